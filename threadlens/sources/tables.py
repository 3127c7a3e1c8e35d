"""Catalog of the landed tables under one base folder.

Each table is a Parquet dataset ``<base>/<name>.parquet`` read with its
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens import schema as S
from threadlens.session import use_utc

_SCHEMAS = {
    "submissions": S.RAW_POSTS,
    "polls": S.POLLS,
    "post_comments": S.COMMENTS,
    "word_vectors": S.WORD_VECTORS,
    "post_store": S.STORE,
    "text_requests": S.TEXT_REQUESTS,
}


class Tables:
    """Reads the project's tables from ``base`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        use_utc(spark)
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if name in _SCHEMAS:
            reader = reader.schema(_SCHEMAS[name])
        return reader.load(self.path(name))

    def submissions(self) -> DataFrame:
        return self.read("submissions")

    def polls(self) -> DataFrame:
        return self.read("polls")

    def post_comments(self) -> DataFrame:
        return self.read("post_comments")

    def word_vectors(self) -> DataFrame:
        return self.read("word_vectors")

    def post_store(self) -> DataFrame:
        return self.read("post_store")

    def text_requests(self) -> DataFrame:
        return self.read("text_requests")


def tables(spark: SparkSession, base: str | Tables) -> Tables:
    """Accept either a ready catalog or a base folder."""
    return base if isinstance(base, Tables) else Tables(spark, base)
