"""Reads over the embedded post store: counts, preview and the training view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.timefmt import PREVIEW_TIME_FORMAT, format_epoch
from threadlens.operators.rowindex import with_row_index

#: Order of the store preview: creation time, then id, then insert time.
PREVIEW_ORDER = ["time", "id", "ingested_at"]

#: Name under which the store is exposed to SQL.
STORE_VIEW = "submissions"

#: Training columns selected through SQL from the store view.
TRAINING_COLUMNS_SQL = f"SELECT score, upvote_ratio, is_nsfw, text_embedded FROM {STORE_VIEW}"


def count_posts(store: DataFrame) -> DataFrame:
    """Number of stored rows, repeated inserts included."""
    return store.agg(F.count(F.lit(1)).alias("n"))


def preview(store: DataFrame, n: int = 10, positions: list[int] | None = None) -> DataFrame:
    """The first ``n`` stored posts by creation time, with the creation time as text.

    A top-n is a distributed partial sort (``TakeOrderedAndProject``); other
    positions can be asked for through ``positions`` and are then picked from
    a distributed row index.
    """
    cols = ["id", "time", "author", "title", "ingested_at"]
    if positions is None:
        top = store.select(*cols).orderBy(*PREVIEW_ORDER).limit(n)
        ranked = top.withColumn("pos", (F.row_number().over(Window.orderBy(*PREVIEW_ORDER)) - 1).cast("int"))
    else:
        ranked = (with_row_index(store.select(*cols), PREVIEW_ORDER, "pos")
                  .filter(F.col("pos").isin(*positions))
                  .withColumn("pos", F.col("pos").cast("int")))
    return ranked.select("pos", "id", "time", "author", "title",
                         format_epoch("time", PREVIEW_TIME_FORMAT).alias("shown_time"))


def sql_view(spark: SparkSession, store: DataFrame) -> DataFrame:
    """Register the store as a temporary view and select the training columns in SQL."""
    store.createOrReplaceTempView(STORE_VIEW)
    return spark.sql(TRAINING_COLUMNS_SQL)


# --- Reference SQL (DuckDB) ----------------------------------------------------------

COUNT_POSTS_SQL = "SELECT count(*) AS n FROM post_store"

PREVIEW_SQL = """SELECT (row_number() OVER (ORDER BY time, id, ingested_at) - 1)::INTEGER AS pos, id, time, author, title,
       strftime(to_timestamp(floor(time)::BIGINT) AT TIME ZONE 'UTC', '%Y-%m-%d, %H:%M:%S') AS shown_time
FROM post_store ORDER BY time, id, ingested_at LIMIT 10"""

STORE_SCAN_SQL = """SELECT id, author, full_name, title, text, score, upvote_ratio, is_nsfw, comments, time, url, topic,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at, text_embedded FROM post_store"""

SQL_VIEW_SQL = "SELECT score, upvote_ratio, is_nsfw, text_embedded FROM post_store"
