"""Flattening landed posts and selecting fetches.

A *fetch* is one post as one poll saw it: the key is ``(id, poll_id)``. Crashed
polls were replayed, so a fetch may land more than once, always unchanged; a
post fetched again by a later poll is a separate fetch with new votes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.timefmt import POINT_TIME_FORMAT, PREVIEW_TIME_FORMAT, format_epoch
from threadlens.schema import POST_COLUMNS

#: Fetch key: one poll's view of one post.
FETCH_KEY = ["id", "poll_id"]


def flatten_raw(raw: DataFrame) -> DataFrame:
    """Raw nested posts to the flat record, one row per landed row.

    Author is ``author.name`` (null for deleted accounts); a null body becomes
    ``''``; comment bodies keep their order with null stubs left out, a null
    list giving ``[]``. The landed comment count (null stubs included) is kept
    as ``n_landed_comments`` for poll statistics.
    """
    bodies = F.transform(F.col("comments"), lambda c: c["body"])
    return raw.select(
        "id", "poll_id",
        F.col("author.name").alias("author"),
        F.col("name").alias("full_name"),
        "title",
        F.coalesce(F.col("selftext"), F.lit("")).alias("text"),
        "score", "upvote_ratio",
        F.col("over_18").alias("is_nsfw"),
        F.coalesce(F.filter(bodies, lambda b: b.isNotNull()),
                   F.array().cast("array<string>")).alias("comments"),
        F.col("created_utc").alias("time"),
        "url",
        F.col("topic").alias("landed_topic"),
        "ingested_at",
        F.when(F.col("comments").isNull(), 0).otherwise(F.size("comments")).cast("long").alias("n_landed_comments"),
    )


def with_poll(flat: DataFrame, polls: DataFrame) -> DataFrame:
    """Flattened rows joined to their poll's canonical topic and interval (no de-duplication).

    A fetch of a poll that the log lacks keeps null for both.
    """
    poll_info = polls.select("poll_id", F.col("topic").alias("topic"), "interval_s")
    return flat.join(poll_info, "poll_id", "left")


def fetches(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Distinct fetches, flattened, with their poll's canonical topic and interval.

    Columns: the normalised post columns plus ``landed_topic``, ``interval_s``
    and ``n_landed_comments``. Duplicates collapse in a partial aggregate on the
    map side before the shuffle on ``(id, poll_id)``; the poll log is joined by
    key and Spark broadcasts it only when its measured size allows.
    """
    return with_poll(flatten_raw(raw).dropDuplicates(FETCH_KEY), polls)


def is_recent(time: Column | str = "time", ingested_at: Column | str = "ingested_at",
              interval_s: Column | str = "interval_s") -> Column:
    """Creation second strictly after ``ingested_at - interval``; no upper bound.

    Compared exactly in microseconds: ``floor(time) * 1e6 > ingested_at - interval * 1e6``.
    """
    t = F.col(time) if isinstance(time, str) else time
    ing = F.col(ingested_at) if isinstance(ingested_at, str) else ingested_at
    iv = F.col(interval_s) if isinstance(interval_s, str) else interval_s
    recent = F.floor(t).cast("long") * F.lit(1_000_000) > F.unix_micros(ing) - iv * F.lit(1_000_000)
    return F.coalesce(~F.isnan(t) & recent, F.lit(False))


def normalize_posts(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """One flat post record per distinct fetch ``(id, poll_id)``."""
    return fetches(raw, polls).select(*POST_COLUMNS)


def recent_fetches(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Fetches created within one poll interval before their fetch (internal columns kept)."""
    # Copies of a fetch are recent together, so old rows go before the shuffle that removes copies.
    return with_poll(flatten_raw(raw), polls).filter(is_recent()).dropDuplicates(FETCH_KEY)


def recency_filter(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Normalised posts created within one poll interval before their fetch."""
    return recent_fetches(raw, polls).select(*POST_COLUMNS)


def topic_filter(raw: DataFrame, polls: DataFrame, topic: str = "AskAnything") -> DataFrame:
    """Normalised posts whose landed forum equals ``topic`` ignoring case.

    The predicate is on the landed ``topic`` column, so Spark evaluates it
    before the de-duplicating shuffle.
    """
    wanted = topic.lower()
    flat = flatten_raw(raw).filter(F.lower(F.col("landed_topic")) == F.lit(wanted))
    flat = flat.dropDuplicates(FETCH_KEY)
    poll_info = polls.select("poll_id", "topic")
    return flat.join(poll_info, "poll_id", "left").select(*POST_COLUMNS)


def latest_by(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """For each ``key``, the row with the greatest ``order`` tuple.

    ``max_by`` is a declarative aggregate, so hot keys collapse map-side in the
    partial aggregate and only one row per key and partition is shuffled.
    """
    payload = [c for c in columns if c not in key]
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_row"))
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in payload]).select(*columns)


def latest_posts(raw: DataFrame, polls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current state of every post: its fetch with the greatest ``(ingested_at, poll_id)``.

    ``columns`` (default: all post columns) names what the caller needs; only
    those travel through the shuffle, so a ranking does not ship bodies and
    comment lists. ``n_comments`` may be asked for as a column of its own.
    """
    wanted = list(columns or POST_COLUMNS)
    flat = flatten_raw(raw).withColumn("n_comments", F.size("comments").cast("int"))
    payload = [c for c in dict.fromkeys(["id", "poll_id", "ingested_at", *wanted]) if c != "topic"]
    newest = latest_by(flat.select(*payload), ["id"], ["ingested_at", "poll_id"], payload)
    if "topic" in wanted:
        newest = newest.join(polls.select("poll_id", "topic"), "poll_id", "left")
    return newest.select(*wanted)


def recent_rows(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Recent landed rows without de-duplication (copies of a fetch stay).

    For consumers that collapse rows by a key anyway, such as metric points
    per ``(tag, ts)``: replayed copies of a fetch share that key, so the extra
    de-duplicating shuffle is not needed.
    """
    return with_poll(flatten_raw(raw), polls).filter(is_recent())


def format_times(raw: DataFrame) -> DataFrame:
    """Creation time of every distinct fetch as text, in the points and preview layouts."""
    return raw.select(*FETCH_KEY, "created_utc").dropDuplicates(FETCH_KEY).select(
        *FETCH_KEY,
        format_epoch("created_utc", POINT_TIME_FORMAT).alias("point_time"),
        format_epoch("created_utc", PREVIEW_TIME_FORMAT).alias("preview_time"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

#: CTEs shared by the reference queries: distinct fetches flattened (``normalized``),
#: with the poll interval and a recency flag.
NORMALIZED_POSTS_CTE = """
fetched AS (
    SELECT DISTINCT ON (id, poll_id) * FROM submissions
),
normalized_full AS (
    SELECT f.id, f.poll_id, f.author.name AS author, f.name AS full_name, f.title,
           coalesce(f.selftext, '') AS text, f.score, f.upvote_ratio, f.over_18 AS is_nsfw,
           coalesce(list_filter(list_transform(f.comments, lambda c: c.body), lambda b: b IS NOT NULL),
                    []::VARCHAR[]) AS comments,
           f.created_utc AS time, f.url, p.topic, f.ingested_at,
           f.topic AS landed_topic, p.interval_s,
           coalesce(len(f.comments), 0) AS n_landed_comments,
           coalesce(NOT isnan(f.created_utc)
                    AND floor(f.created_utc)::BIGINT * 1000000 > epoch_us(f.ingested_at) - p.interval_s * 1000000,
                    false) AS recent
    FROM fetched f LEFT JOIN polls p USING (poll_id)
),
normalized AS (
    SELECT id, poll_id, author, full_name, title, text, score, upvote_ratio, is_nsfw, comments,
           time, url, topic, ingested_at
    FROM normalized_full
),
latest AS (
    SELECT * FROM normalized
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, poll_id DESC) = 1
)"""

_POST_SELECT = """id, poll_id, author, full_name, title, text, score, upvote_ratio, is_nsfw, comments,
       time, url, topic, ingested_at AT TIME ZONE 'UTC' AS ingested_at"""

NORMALIZE_POSTS_SQL = f"""WITH {NORMALIZED_POSTS_CTE}
SELECT {_POST_SELECT} FROM normalized"""

RECENCY_FILTER_SQL = f"""WITH {NORMALIZED_POSTS_CTE}
SELECT {_POST_SELECT} FROM normalized_full WHERE recent"""

TOPIC_FILTER_SQL = f"""WITH {NORMALIZED_POSTS_CTE}
SELECT {_POST_SELECT} FROM normalized_full WHERE lower(landed_topic) = lower('AskAnything')"""

LATEST_POSTS_SQL = f"""WITH {NORMALIZED_POSTS_CTE}
SELECT {_POST_SELECT} FROM latest"""

FORMAT_TIME_SQL = """SELECT id, poll_id,
       strftime(to_timestamp(floor(created_utc)::BIGINT) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS point_time,
       strftime(to_timestamp(floor(created_utc)::BIGINT) AT TIME ZONE 'UTC', '%Y-%m-%d, %H:%M:%S') AS preview_time
FROM (SELECT DISTINCT ON (id, poll_id) * FROM submissions)"""
