"""Applying the newest saved model version to free texts and freshly ingested posts.

The version is loaded once per run, and texts are embedded at the width its
models were trained on; the three models are chained over the embedded rows
as plain projections (no shuffle). Rows without an embedding
(texts with no token) bypass the models and keep null predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.models import registry
from threadlens.models.estimators import MODELS, MODEL_NAMES, predict_all, with_features
from threadlens.operators.embedding import embed_texts
from threadlens.plans.ingest import embedded_fetches

PREDICTION_COLUMNS = [MODELS[n][1] for n in MODEL_NAMES]


def score_embedded(saved: registry.ModelVersion, rows: DataFrame, key: list[str],
                   embedding: str = "text_embedded") -> DataFrame:
    """``key`` plus the three predictions; null embeddings give null predictions."""
    has = rows.filter(F.col(embedding).isNotNull())
    scored = predict_all(saved.models, with_features(has.select(*key, embedding), embedding))
    scored = scored.select(*key, *[F.col(c).cast("double").alias(c) for c in PREDICTION_COLUMNS])
    missing = rows.filter(F.col(embedding).isNull()).select(
        *key, *[F.lit(None).cast("double").alias(c) for c in PREDICTION_COLUMNS])
    return scored.unionByName(missing)


def score_texts(spark: SparkSession, requests: DataFrame, vectors: DataFrame, model_root: str,
                saved: registry.ModelVersion | None = None) -> DataFrame:
    """Predictions for each distinct free-text request."""
    saved = saved or registry.load_version(spark, model_root)
    emb = embed_texts(requests, vectors, saved.n_features)
    return score_embedded(saved, emb, ["request_id"])


def score_new_posts(spark: SparkSession, raw: DataFrame, polls: DataFrame, vectors: DataFrame,
                    model_root: str) -> DataFrame:
    """Predictions for each recent, token-bearing fetch of an ingest run."""
    saved = registry.load_version(spark, model_root)
    rows = embedded_fetches(raw, polls, vectors, saved.n_features).select("id", "poll_id", "text_embedded")
    return score_embedded(saved, rows, ["id", "poll_id"])
