"""Versioned model store: three models plus the ratio cuts, committed by a manifest.

Layout under the registry root (any Hadoop-compatible path)::

    versions/<version>/score/          PipelineModel
    versions/<version>/nsfw/           PipelineModel
    versions/<version>/upvote_class/   PipelineModel
    versions/<version>/cuts/           Parquet (k, cut)
    manifest/                          Parquet, one row per complete version

A version is written into its own fresh folder and becomes visible only when
its manifest row is appended, after all four parts are saved. A run that
fails part-way leaves no manifest row, so readers keep using the previous
version and the partial folder is ignored. Versions are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from threadlens.models.estimators import MODEL_NAMES


@dataclass
class ModelVersion:
    """A complete saved version: its name, models and ratio cuts."""

    version: str
    models: dict[str, PipelineModel]
    cuts: list[float]

    @property
    def n_features(self) -> int:
        """Width of the embedding the models were trained on."""
        return int(self.models["score"].stages[0].numFeatures)


def _root(root: str) -> str:
    return root.rstrip("/")


def new_version_name() -> str:
    """Sortable and unique: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def save_version(spark: SparkSession, root: str, models: dict[str, PipelineModel], cuts: list[float],
                 info: dict[str, dict] | None = None) -> str:
    """Save the three models and the cuts under a new version, then commit it."""
    version = new_version_name()
    base = f"{_root(root)}/versions/{version}"
    for name in MODEL_NAMES:
        models[name].write().save(f"{base}/{name}")
    cut_rows = [(k + 1, float(c)) for k, c in enumerate(cuts)]
    spark.createDataFrame(cut_rows, "k int, cut double").coalesce(1).write.parquet(f"{base}/cuts")
    info = info or {}
    manifest = [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), name,
                 int(info.get(name, {}).get("n_train", 0)), int(info.get(name, {}).get("n_classes", 0)),
                 info.get(name, {}).get("trained_until"))
                for name in MODEL_NAMES]
    (spark.createDataFrame(manifest, "version string, committed_at timestamp, model string, "
                                     "n_train long, n_classes long, trained_until double")
     .coalesce(1).write.mode("append").parquet(f"{_root(root)}/manifest"))
    return version


def complete_versions(spark: SparkSession, root: str) -> dict[str, float | None]:
    """Every complete version, oldest first, with the greatest creation time it was trained on.

    Names begin with the UTC time of saving, so their order doesn't depend on
    the time zone of the machine that saved or reads them.
    """
    try:
        manifest = spark.read.parquet(f"{_root(root)}/manifest")
    except AnalysisException:
        return {}
    complete = (manifest.groupBy("version").agg(F.countDistinct("model").alias("m"), F.max("trained_until").alias("until"))
                .filter(F.col("m") == len(MODEL_NAMES)))
    return {row["version"]: row["until"] for row in complete.orderBy("version").collect()}


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Name of the newest complete version, or None when none is committed."""
    return max(complete_versions(spark, root), default=None)


def load_version(spark: SparkSession, root: str, version: str | None = None) -> ModelVersion:
    """Load a complete version (the newest by default) once; fails when none exists."""
    version = version or newest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete model version under {root}")
    base = f"{_root(root)}/versions/{version}"
    models = {name: PipelineModel.load(f"{base}/{name}") for name in MODEL_NAMES}
    cuts = [float(r["cut"]) for r in spark.read.parquet(f"{base}/cuts").orderBy("k").collect()]
    return ModelVersion(version, models, cuts)
