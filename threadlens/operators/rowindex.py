"""Contiguous row positions and prefix sums over an explicit order, without one task.

A global ``row_number()`` window moves every row into a single task. Instead,
rows are range-partitioned on the full sort key (Spark samples the key to
pick balanced boundaries, so even a day or value holding a third of all rows
is split across partitions), sorted within each partition, and numbered
locally. The range-partitioned frame is checkpointed to the shared checkpoint
folder so that the per-partition counts and the final numbering read exactly
the same partitions, also when executors are lost and tasks rerun. The
per-partition totals (one row per partition, a bound set by the partition
count, not by the data) become offsets that are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.session import require_checkpoint_dir


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, keys: list[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition on the full key.

    Without an explicit count, adaptive execution may merge adjacent ranges
    of a small input (the merged partitions stay in key order), while a large
    input keeps ``spark.sql.shuffle.partitions`` ranges.
    """
    if num_partitions:
        return df.repartitionByRange(num_partitions, *keys)
    return df.repartitionByRange(*keys)


def _offsets(df: DataFrame, part_totals: DataFrame) -> tuple[DataFrame, int]:
    """Turn per-partition totals into a small frame of exclusive running offsets, plus the total."""
    rows = sorted(part_totals.collect(), key=lambda r: r["_part"])
    acc, out = 0, []
    for r in rows:
        out.append((int(r["_part"]), acc, int(r["_first"]) if r["_first"] is not None else 0))
        acc += int(r["_total"])
    schema = "_part int, _offset long, _first long"
    return df.sparkSession.createDataFrame(out, schema), acc


def with_row_index(df: DataFrame, order: list[str | Column], idx_col: str = "idx",
                   num_partitions: int | None = None) -> DataFrame:
    """Adds ``idx_col``: 0..n-1 in ``order`` (ascending columns or sort expressions).

    Rows equal in every order key get distinct positions in an arbitrary order
    among themselves. The result does not depend on the input's partitioning.
    """
    return indexed(df, order, idx_col, num_partitions)[0]


def indexed(df: DataFrame, order: list[str | Column], idx_col: str = "idx",
            num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """:func:`with_row_index` plus the row count, known from the partition totals."""
    require_checkpoint_dir(df.sparkSession)
    keys = _order_cols(order)
    ordered = _ranged(df, keys, num_partitions).sortWithinPartitions(*keys)
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    totals = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_total"), F.min("_mid").alias("_first"))
    offsets, n = _offsets(df, totals)
    out = tagged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(idx_col, F.col("_offset") + F.col("_mid") - F.col("_first"))
    return out.drop("_part", "_mid", "_offset", "_first"), n


def with_prefix_sum(df: DataFrame, order: list[str | Column], weight: str,
                    before_col: str = "before", num_partitions: int | None = None) -> DataFrame:
    """Adds ``before_col``: the sum of ``weight`` over all rows strictly earlier in ``order``.

    Meant for already-reduced frames (for example value -> count tables), where
    the window per range partition shuffles only those rows.
    """
    require_checkpoint_dir(df.sparkSession)
    keys = _order_cols(order)
    ranged = (_ranged(df, keys, num_partitions)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_total"), F.lit(0).alias("_first"))
    offsets, _ = _offsets(df, totals)
    w = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(w), F.lit(0)))
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumn(before_col, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_part", "_local", "_offset", "_first")


def split_label(idx: Column | str, n: Column | int, ratio: float = 0.8) -> Column:
    """``'train'`` for the first ``floor(n * ratio)`` positions, ``'test'`` after."""
    i = F.col(idx) if isinstance(idx, str) else idx
    total = F.lit(n) if isinstance(n, int) else n
    cut = F.floor(total.cast("double") * F.lit(float(ratio)))
    return F.when(i < cut, F.lit("train")).otherwise(F.lit("test"))
