"""Metric points and per-interval activity counts.

Each recent fetch becomes one time-series point stamped with its *ingest*
time (truncated to the second), as the activity sink records it. The
dashboard counts points per fixed-width bucket, empty buckets included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.timefmt import POINT_TIME_FORMAT, format_epoch
from threadlens.operators.posts import NORMALIZED_POSTS_CTE, latest_by, recent_fetches, recent_rows
from threadlens.schema import POINT_COLUMNS

#: Measurement name of the activity points.
MEASUREMENT = "tasks"


def point_rows(recent: DataFrame) -> DataFrame:
    """One candidate point per recent fetch, with its resolution keys kept.

    Columns: the point columns plus ``poll_id`` and ``ingested_at``.
    """
    return recent.select(
        F.lit(MEASUREMENT).alias("measurement"),
        F.col("id").alias("tag"),
        F.date_trunc("second", F.col("ingested_at")).alias("ts"),
        "id", "author", "score", "upvote_ratio",
        format_epoch("time", POINT_TIME_FORMAT).alias("created"),
        "poll_id", "ingested_at",
    )


def resolve_points(candidates: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One point per ``(tag, ts)``: the candidate with the greatest ``order`` wins."""
    order = order or ["poll_id"]
    return latest_by(candidates, ["tag", "ts"], order, POINT_COLUMNS)


def to_points(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Points of all recent fetches, one per ``(tag, ts)``, greatest ``poll_id`` kept."""
    return resolve_points(point_rows(recent_rows(raw, polls)))


def bucket_counts(points: DataFrame, width_s: int = 60, ts_col: str = "ts",
                  id_col: str | None = "id") -> DataFrame:
    """Points per ``[b, b + width)`` bucket, ``b`` a multiple of ``width_s`` since the epoch.

    Only buckets holding points appear; see :func:`zero_fill` for the spine.
    Output: ``bucket`` (epoch seconds, long) and ``n``.
    """
    secs = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(1_000_000 * width_s)).cast("long") * F.lit(width_s)
    counted = F.count(F.col(id_col)) if id_col else F.count(F.lit(1))
    return points.groupBy(secs.alias("bucket")).agg(counted.alias("n"))


def zero_fill(spark: SparkSession, counts: DataFrame, width_s: int = 60,
              out_col: str = "bucket_start") -> DataFrame:
    """Every bucket from the first through the last, ``n`` = 0 where no point fell.

    The two bounds are the only values brought to the Spark driver; the spine is
    a distributed ``spark.range`` joined to the (one row per bucket) counts.
    """
    counts = counts.persist()
    bounds = counts.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        counts.unpersist()
        return spark.createDataFrame([], f"{out_col} timestamp, n bigint")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    n_buckets = (hi - lo) // width_s + 1
    slices = max(1, min(n_buckets // 100_000 + 1, spark.sparkContext.defaultParallelism))
    spine = spark.range(lo, hi + 1, width_s, numPartitions=slices).withColumnRenamed("id", "bucket")
    filled = spine.join(counts, "bucket", "left")
    return filled.select(F.timestamp_seconds(F.col("bucket")).alias(out_col),
                         F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def count_per_interval(spark: SparkSession, raw: DataFrame, polls: DataFrame,
                       width_s: int = 60) -> DataFrame:
    """Points per ``width_s``-second bucket, every bucket from first to last included."""
    counts = bucket_counts(to_points(raw, polls), width_s)
    return zero_fill(spark, counts, width_s, "bucket_start")


def arrivals_per_minute(spark: SparkSession, raw: DataFrame, polls: DataFrame) -> DataFrame:
    """The activity dashboard: post fetches arriving each minute, quiet minutes at 0."""
    return count_per_interval(spark, raw, polls, 60).withColumnRenamed("bucket_start", "minute")


def batch_stats(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Per poll: recent fetches it handed on and the landed comments they carried.

    Counted before token-less posts are dropped; a comment list's null stubs count.
    """
    return (recent_fetches(raw, polls)
            .groupBy("poll_id")
            .agg(F.max("ingested_at").alias("ingested_at"),
                 F.count(F.lit(1)).alias("n_posts"),
                 F.sum("n_landed_comments").cast("long").alias("n_comments")))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

POINTS_CTE = NORMALIZED_POSTS_CTE + """,
points AS (
    SELECT 'tasks' AS measurement, id AS tag, date_trunc('second', ingested_at) AS ts, id, author,
           score, upvote_ratio, strftime(to_timestamp(floor(time)::BIGINT) AT TIME ZONE 'UTC',
                                         '%Y-%m-%d %H:%M:%S') AS created
    FROM normalized_full WHERE recent
    QUALIFY row_number() OVER (PARTITION BY id, date_trunc('second', ingested_at) ORDER BY poll_id DESC) = 1
)"""

TO_POINTS_SQL = f"""WITH {POINTS_CTE}
SELECT measurement, tag, ts AT TIME ZONE 'UTC' AS ts, id, author, score, upvote_ratio, created FROM points"""

COUNT_PER_MINUTE_SQL = f"""WITH {POINTS_CTE},
b AS (SELECT floor(epoch_us(ts) / 60000000)::BIGINT * 60 AS bucket FROM points WHERE id IS NOT NULL),
spine AS (SELECT unnest(range(min(bucket), max(bucket) + 1, 60)) AS bucket FROM b)
SELECT to_timestamp(s.bucket) AT TIME ZONE 'UTC' AS bucket_start, count(b.bucket) AS n
FROM spine s LEFT JOIN b USING (bucket) GROUP BY s.bucket"""

ARRIVALS_PER_MINUTE_SQL = f"""SELECT bucket_start AS minute, n FROM ({COUNT_PER_MINUTE_SQL})"""

BATCH_STATS_SQL = f"""WITH {NORMALIZED_POSTS_CTE}
SELECT poll_id, max(ingested_at) AT TIME ZONE 'UTC' AS ingested_at, count(*) AS n_posts,
       sum(n_landed_comments) AS n_comments
FROM normalized_full WHERE recent GROUP BY poll_id"""
