"""Reading input columns, and intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.session import staged

__all__ = ["staged", "table", "text_key"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder (any path that Spark can read)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_key(text: Column) -> Column:
    """A 64-bit digest that tells apart different texts stored under one id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
