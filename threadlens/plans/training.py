"""Training, evaluating and saving the three post models over the post store.

Feature rows are stored posts with a known flag and a usable up-vote ratio
(repeated inserts count). They are ordered by ``(time, id, ingested_at)``,
numbered with a distributed row index, and the first ``floor(0.8 n)`` train;
the split is not random and does not depend on partitioning.

Predictions stay distributed: metrics are aggregates over a per-model
confusion table (one row per model, label and prediction), so no prediction
is collected.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.models import registry
from threadlens.models.estimators import MODEL_NAMES, MODELS, ModelParams, fit, predict, with_features
from threadlens.models.metrics import MODEL_METRICS
from threadlens.operators.quantiles import (FEATURE_ROWS_CTE, approx_cuts, class_of, class_table,
                                            exact_cuts)
from threadlens.operators.rowindex import indexed, split_label

#: Order of the training rows.
TRAIN_ORDER = ["time", "id", "ingested_at"]

#: Share of the ordered rows that trains.
TRAIN_RATIO = 0.8

#: Training targets a label can be picked from.
TARGETS = ("score", "is_nsfw", "upvote_class")


def feature_rows(store: DataFrame) -> DataFrame:
    """Stored rows with a known flag and a ratio that is neither null nor NaN."""
    return store.filter(F.col("is_nsfw").isNotNull() & F.col("upvote_ratio").isNotNull()
                        & ~F.isnan("upvote_ratio"))


def ratio_cuts(store: DataFrame, exact: bool = True, relative_error: float = 0.001) -> list[float]:
    """The five sextile cuts of the feature rows' up-vote ratio."""
    rows = feature_rows(store).select("upvote_ratio")
    return exact_cuts(rows, "upvote_ratio") if exact else approx_cuts(rows, "upvote_ratio", relative_error)


def _features(store: DataFrame, cuts: list[float]) -> DataFrame:
    return feature_rows(store).select(
        "id", "time", "ingested_at", "score", "upvote_ratio",
        F.when(F.col("is_nsfw"), 1.0).otherwise(0.0).alias("is_nsfw"),
        class_of("upvote_ratio", cuts).alias("upvote_class"),
        "text_embedded", "topic")


def feature_frame(store: DataFrame, cuts: list[float] | None = None) -> DataFrame:
    """Training frame: targets as numbers, ratio class and the embedding."""
    cuts = ratio_cuts(store) if cuts is None else cuts
    return _features(store, cuts).drop("topic")


def quantile_classes(store: DataFrame, exact: bool = True, relative_error: float = 0.001) -> DataFrame:
    """Ratio classes with their cut bounds and row counts."""
    cuts = ratio_cuts(store, exact, relative_error)
    return class_table(feature_rows(store), "upvote_ratio", cuts)


def labeled_frame(store: DataFrame, target: str) -> DataFrame:
    """One target of the feature frame as ``label`` beside the ``features`` array."""
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; expected one of {TARGETS}")
    return feature_frame(store).select("id", "ingested_at", F.col("text_embedded").alias("features"),
                                       F.col(target).cast("double").alias("label"))


@dataclass
class OrderedSplit:
    """Feature rows with their position ``idx`` and ``part`` ('train' or 'test')."""

    frame: DataFrame
    n_total: int
    n_train: int
    cuts: list[float] = field(default_factory=list)

    @property
    def n_test(self) -> int:
        return self.n_total - self.n_train

    def part(self, name: str) -> DataFrame:
        return self.frame.filter(F.col("part") == name)


def ordered_split(store: DataFrame, ratio: float = TRAIN_RATIO, cuts: list[float] | None = None) -> OrderedSplit:
    """Number the feature rows in training order and split them at ``floor(n * ratio)``.

    ``cuts`` are the ratio cuts for ``upvote_class``: computed exactly when
    None; pass saved cuts to reuse them, or ``[]`` when the class is not needed.
    """
    cuts = ratio_cuts(store) if cuts is None else cuts
    frame, n = indexed(_features(store, cuts), TRAIN_ORDER, "idx")
    frame = frame.withColumn("part", split_label("idx", n, ratio))
    return OrderedSplit(frame, n, int(math.floor(n * ratio)), cuts)


def row_positions(store: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """``idx, id, ingested_at, part`` of the ordered split; only the sort keys are shuffled."""
    frame, n = indexed(feature_rows(store).select(*TRAIN_ORDER), TRAIN_ORDER, "idx")
    return frame.select("idx", "id", "ingested_at", split_label("idx", n, ratio).alias("part"))


def split_counts(store: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Total, train and test row counts of the ordered split; nothing is sorted for them."""
    n = feature_rows(store).agg(F.count(F.lit(1)).alias("n_total"))
    n = n.withColumn("n_train", F.floor(F.col("n_total") * F.lit(float(ratio))))
    return n.withColumn("n_test", F.col("n_total") - F.col("n_train"))


#: Training rows per partition of the persisted training frame.
ROWS_PER_TRAIN_PARTITION = 20_000


def train_rows(split: OrderedSplit) -> DataFrame:
    """The train rows, dealt to partitions by position, a fixed number to each.

    Learners that sample per partition then draw the same rows on any number
    of cores, and tiny partitions don't slow every optimiser iteration.
    """
    parts = max(1, -(-split.n_train // ROWS_PER_TRAIN_PARTITION))
    place = (F.col("idx") / ROWS_PER_TRAIN_PARTITION).cast("int")
    return split.part("train").repartitionById(parts, place).sortWithinPartitions("idx")


def fit_models(split: OrderedSplit, names: list[str] | None = None,
               params: ModelParams = ModelParams()) -> dict[str, PipelineModel]:
    """Fit the chosen models on the train rows (persisted once for the iterative fits).

    The fits are independent, so they are submitted from separate threads and
    Spark schedules their jobs side by side on the cluster.
    """
    chosen = names or MODEL_NAMES
    train = with_features(train_rows(split)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train.count()
        with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
            futures = {name: pool.submit(fit, name, train, params) for name in chosen}
            return {name: f.result() for name, f in futures.items()}
    finally:
        train.unpersist()


def prediction_table(split: OrderedSplit, models: dict[str, PipelineModel]) -> DataFrame:
    """One row per model and test row: model, idx, id, label, prediction (plus topic)."""
    return predictions(split.part("test"), models, ["idx", "id", "topic"])


def predictions(rows: DataFrame, models: dict[str, PipelineModel], keep: list[str]) -> DataFrame:
    """One row per model and feature row: the columns to keep, model, label and prediction."""
    scored = with_features(rows)
    names = [n for n in MODEL_NAMES if n in models]
    for name in names:
        scored = predict(name, models[name], scored)
    pairs = ", ".join(
        f"'{name}', CAST({MODELS[name][0]} AS DOUBLE), CAST({MODELS[name][1]} AS DOUBLE)" for name in names)
    return scored.selectExpr(*keep, f"stack({len(names)}, {pairs}) AS (model, label, prediction)")


def metrics_table(pred: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Each model's metric from one confusion table: ``(group..., model, metric, n, value)``.

    RMSE for ``score``, support-weighted F1 for ``nsfw``, accuracy for
    ``upvote_class``.
    """
    g = [*(group or []), "model"]
    conf = pred.groupBy(*g, "label", "prediction").agg(F.count(F.lit(1)).alias("m"))
    hit = F.when(F.col("label") == F.col("prediction"), F.col("m")).otherwise(0)
    base = conf.groupBy(*g).agg(
        F.sum("m").alias("n"),
        F.sum(F.col("m") * F.pow(F.col("prediction") - F.col("label"), 2)).alias("sse"),
        F.sum(hit).alias("hits"))
    per_label = conf.groupBy(*g, "label").agg(F.sum("m").alias("n_c"), F.sum(hit).alias("t_c"))
    per_pred = conf.groupBy(*g, F.col("prediction").alias("label")).agg(F.sum("m").alias("p_c"))
    f1 = (per_label.join(per_pred, [*g, "label"], "left")
          .groupBy(*g).agg(F.sum(F.col("n_c") * 2.0 * F.col("t_c")
                                 / (F.col("n_c") + F.coalesce(F.col("p_c"), F.lit(0)))).alias("f1num")))
    out = base.join(f1, g, "left")
    metric = F.create_map(*[x for k, v in MODEL_METRICS.items() for x in (F.lit(k), F.lit(v))])[F.col("model")]
    value = (F.when(F.col("model") == "score", F.sqrt(F.col("sse") / F.col("n")))
             .when(F.col("model") == "nsfw", F.col("f1num") / F.col("n"))
             .otherwise(F.col("hits") / F.col("n")))
    return out.select(*g, metric.alias("metric"), F.col("n").cast("long").alias("n"), value.alias("value"))


def report(split: OrderedSplit, pred: DataFrame) -> DataFrame:
    """``model, metric, value, n_total, n_train, n_test``: one row per model."""
    m = metrics_table(pred)
    return m.select("model", "metric", "value",
                    F.lit(split.n_total).cast("long").alias("n_total"),
                    F.lit(split.n_train).cast("long").alias("n_train"),
                    F.lit(split.n_test).cast("long").alias("n_test"))


def eval_by_topic(pred: DataFrame) -> DataFrame:
    """Each model's test metric per forum."""
    m = metrics_table(pred, ["topic"])
    return m.select("topic", "model", "metric", "n", "value")


def train_report(store: DataFrame, params: ModelParams = ModelParams()) -> DataFrame:
    """Fit the three models on the ordered split and report one test metric each."""
    split = ordered_split(store)
    models = fit_models(split, params=params)
    return report(split, prediction_table(split, models))


def fit_and_predict(store: DataFrame, model: str, params: ModelParams = ModelParams()) -> DataFrame:
    """Train one model and predict the test rows: ``idx, id, label, prediction``."""
    split = ordered_split(store, cuts=None if model == "upvote_class" else [])
    models = fit_models(split, [model], params)
    return prediction_table(split, models).select("idx", "id", "label", "prediction")


# --- saved versions ------------------------------------------------------------------

def _train_info(split: OrderedSplit) -> dict[str, dict]:
    train = split.part("train")
    row = train.agg(*[F.countDistinct(MODELS[n][0]).alias(n) for n in MODEL_NAMES], F.max("time").alias("until")).first()
    return {n: {"n_train": split.n_train, "n_classes": int(row[n]), "trained_until": row["until"]} for n in MODEL_NAMES}


def retrain_and_save(spark: SparkSession, store: DataFrame, root: str,
                     params: ModelParams = ModelParams()) -> tuple[DataFrame, OrderedSplit, dict]:
    """Fit the three models and save them with the cuts as a new committed version.

    Returns the per-model summary (``model, target, n_train, n_classes,
    version``), the split and the fitted models.
    """
    split = ordered_split(store)
    models = fit_models(split, params=params)
    info = _train_info(split)
    version = registry.save_version(spark, root, models, split.cuts, info)
    rows = [(n, MODELS[n][0], info[n]["n_train"], info[n]["n_classes"], version) for n in MODEL_NAMES]
    summary = spark.createDataFrame(rows, "model string, target string, n_train bigint, "
                                          "n_classes bigint, version string")
    return summary, split, models


def evaluate_saved(spark: SparkSession, store: DataFrame, root: str) -> DataFrame:
    """Metrics of the newest complete saved version on the current test split (no refit)."""
    saved = registry.load_version(spark, root)
    split = ordered_split(store, cuts=saved.cuts)
    return report(split, prediction_table(split, saved.models))


def model_drift(spark: SparkSession, store: DataFrame, root: str) -> DataFrame:
    """Metrics of every complete saved version on the posts newer than its train rows, by day of ingest.

    Returns version, model, day (UTC), trained_until (the greatest creation
    time among the version's train rows), metric, n and value. Nothing is
    refitted, and true ratio classes come from the version's own cuts. A
    version without newer posts has no row; fails when no version is saved.
    """
    versions = registry.complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete model version under {root}")
    reports = []
    for name, until in versions.items():
        saved = registry.load_version(spark, root, name)
        newer = _features(store, saved.cuts).where(F.col("time") > until).withColumn("day", F.to_date("ingested_at"))
        by_day = metrics_table(predictions(newer, saved.models, ["day"]), ["day"])
        reports.append(by_day.select(F.lit(name).alias("version"), "model", "day", F.lit(until).alias("trained_until"),
                                     "metric", "n", "value"))
    return reduce(DataFrame.unionByName, reports)


#: Modes of the model service.
MODES = ("auto", "train", "load")


def train_or_load(spark: SparkSession, store: DataFrame, root: str, mode: str = "auto",
                  params: ModelParams = ModelParams()) -> DataFrame:
    """Train and save when no complete version exists (or when asked), else evaluate it."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    present = registry.newest_version(spark, root) is not None
    if mode == "load" or (mode == "auto" and present):
        return evaluate_saved(spark, store, root).withColumn("mode", F.lit("load"))
    _, split, models = retrain_and_save(spark, store, root, params)
    return report(split, prediction_table(split, models)).withColumn("mode", F.lit("train"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

FEATURE_FRAME_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT id, time, ingested_at AT TIME ZONE 'UTC' AS ingested_at, score, upvote_ratio,
       CASE WHEN is_nsfw THEN 1.0 ELSE 0.0 END::DOUBLE AS is_nsfw, upvote_class, text_embedded
FROM cl"""

LABELED_FRAME_SCORE_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, text_embedded AS features, score::DOUBLE AS label
FROM cl"""

_INDEXED_CTE = f"""{FEATURE_ROWS_CTE},
ix AS (SELECT (row_number() OVER (ORDER BY time, id, ingested_at) - 1) AS idx, id, ingested_at FROM fr)"""

ROW_INDEX_SQL = f"""WITH {_INDEXED_CTE}
SELECT idx, id, ingested_at AT TIME ZONE 'UTC' AS ingested_at FROM ix"""

ORDERED_SPLIT_SQL = f"""WITH {_INDEXED_CTE}
SELECT idx, id, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       CASE WHEN idx < floor((SELECT n FROM cnt) * 0.8) THEN 'train' ELSE 'test' END AS part
FROM ix"""

SPLIT_COUNTS_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT n AS n_total, floor(n * 0.8)::BIGINT AS n_train, (n - floor(n * 0.8))::BIGINT AS n_test FROM cnt"""
