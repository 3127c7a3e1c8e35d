"""Landed raw post dumps: JSON lines (or Parquet) read with the declared nested schema.

Lines that do not parse against the schema are not dropped silently: the
reader keeps them in Spark's corrupt-record column, and
:func:`read_landed` can write them to a quarantine table before returning the
good rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from threadlens.schema import RAW_POSTS
from threadlens.session import use_utc

#: Column that holds a landed line which failed to parse.
CORRUPT_COLUMN = "_corrupt_record"

#: Timestamp layout of landed JSON: microsecond precision with offset (the default keeps milliseconds only).
LANDED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def landed_schema(with_corrupt: bool = True) -> StructType:
    fields = list(RAW_POSTS.fields)
    if with_corrupt:
        fields.append(StructField(CORRUPT_COLUMN, StringType(), True))
    return StructType(fields)


def scan_landed(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """All landed rows; JSON lines that fail to parse carry their text in ``_corrupt_record``."""
    use_utc(spark)
    if fmt == "json":
        return (spark.read.schema(landed_schema())
                .option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
                .option("timestampFormat", LANDED_TIMESTAMP_FORMAT)
                .json(path))
    return spark.read.format(fmt).schema(RAW_POSTS).load(path).withColumn(
        CORRUPT_COLUMN, F.lit(None).cast("string"))


def quarantine(rows: DataFrame, path: str, run_id: str) -> None:
    """Write the lines that failed to parse, replacing what ``run_id`` wrote before."""
    source = F.col("source_file") if "source_file" in rows.columns else F.lit(None).cast("string")
    bad = rows.filter(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col(CORRUPT_COLUMN).alias("line"), source.alias("source_file"), "id", F.lit(run_id).alias("run"))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def read_landed(spark: SparkSession, path: str, fmt: str = "json",
                quarantine_path: str | None = None, run_id: str = "landed") -> DataFrame:
    """Good landed rows with the declared schema; bad lines optionally quarantined.

    Bad lines are kept per run, and reading again as the same run replaces them.

    Every parsed row is kept: repeats, re-fetches, nulls and NaN unchanged.
    """
    rows = scan_landed(spark, path, fmt)
    if quarantine_path is not None and fmt == "json":
        # Spark refuses scans that read only the corrupt-record column, so the
        # parsed id (null for most bad lines) travels along.
        quarantine(rows.withColumn("source_file", F.input_file_name()), quarantine_path, run_id)
    good = rows.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    return good


def land(df: DataFrame, path: str, fmt: str = "json", mode: str = "append") -> None:
    """Write raw posts as a landed dump (what the poller does)."""
    writer = df.select(*[f.name for f in RAW_POSTS.fields]).write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("timestampFormat", LANDED_TIMESTAMP_FORMAT)
    writer.save(path)
