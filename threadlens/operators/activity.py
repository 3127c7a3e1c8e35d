"""Activity reports over fetches: per hour, day, author, poll and post.

All of them are grouped aggregations whose partial (map-side) stage collapses
hot groups, such as a forum holding a large share of the rows, before the
shuffle. Distinct counts over several columns are planned by Spark with an
expand step, still grouped by the fine key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.timefmt import epoch_to_timestamp, seconds_between
from threadlens.operators.posts import (FETCH_KEY, NORMALIZED_POSTS_CTE, fetches, flatten_raw, is_recent,
                                        latest_posts, with_poll)


def created_per_hour(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Current posts created per forum and UTC hour (by creation, not arrival)."""
    current = latest_posts(raw, polls, ["id", "time", "topic"])
    hour = F.date_trunc("hour", epoch_to_timestamp("time"))
    return (current.groupBy("topic", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_posts")))


def topic_daily_activity(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Per forum and UTC day of ingest: fetches, distinct posts, polls and comments."""
    rows = fetches(raw, polls)
    return (rows.groupBy("topic", F.to_date("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.countDistinct("id").alias("n_posts"),
                 F.countDistinct("poll_id").alias("n_polls"),
                 F.sum(F.size("comments")).cast("long").alias("n_comments")))


def author_activity(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Per author (exact name): posts, total current score and active period."""
    current = latest_posts(raw, polls, ["id", "author", "score", "time"]).filter(F.col("author").isNotNull())
    return (current.groupBy("author")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sum("score").cast("long").alias("total_score"),
                 F.min("time").alias("first_time"),
                 F.max("time").alias("last_time")))


def poll_stats(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Health of every poll: fetched, recent, limit hit, crashed, fetch duration."""
    fetched = raw.select(*FETCH_KEY, "created_utc", "ingested_at").dropDuplicates(FETCH_KEY)
    per = (fetched.join(polls.select("poll_id", "interval_s"), "poll_id", "left")
           .groupBy("poll_id")
           .agg(F.count(F.lit(1)).alias("n_fetched"),
                F.count_if(is_recent("created_utc")).alias("n_recent")))
    out = polls.join(per, "poll_id", "left")
    n_fetched = F.coalesce(F.col("n_fetched"), F.lit(0)).cast("long")
    return out.select(
        "poll_id", "topic", "listing", "started_at",
        n_fetched.alias("n_fetched"),
        F.coalesce(F.col("n_recent"), F.lit(0)).cast("long").alias("n_recent"),
        (n_fetched >= F.col("requested")).alias("capped"),
        F.col("finished_at").isNull().alias("crashed"),
        seconds_between("finished_at", "started_at").alias("fetch_seconds"),
    )


def _lagged(raw: DataFrame, polls: DataFrame) -> DataFrame:
    rows = fetches(raw, polls)
    lag = F.unix_micros("ingested_at") / F.lit(1_000_000.0) - F.col("time")
    return rows.select("topic", F.to_date("ingested_at").alias("day"), lag.alias("lag"),
                       is_recent().alias("recent"))


def ingest_lag(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Per forum and UTC day: fetches, mean and max wait, and fetches too late to count."""
    return (_lagged(raw, polls).groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("lag").alias("mean_lag"),
                 F.max("lag").alias("max_lag"),
                 F.count_if(~F.col("recent")).alias("n_late")))


def ingest_lag_quantiles(raw: DataFrame, polls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per forum: approximate median, 90th and 99th percentile of ingest lag.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial and bounded in memory; its rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    agg = _lagged(raw, polls).groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("topic", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_distinct_authors(raw: DataFrame, polls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per forum and UTC day: fetches and an estimate of distinct authors (HyperLogLog++)."""
    rows = fetches(raw, polls).filter(F.col("author").isNotNull())
    agg = (rows.groupBy("topic", F.to_date("ingested_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_fetches"),
                F.approx_count_distinct("author", rsd).alias("_authors")))
    return agg.select("topic", "day", "n_fetches",
                      F.least(F.col("_authors"), F.col("n_fetches")).cast("long").alias("authors"))


def refetch_stats(raw: DataFrame) -> DataFrame:
    """Per post: fetches, first and last fetch time and score, and the score change."""
    rows = raw.select("id", "poll_id", "ingested_at", "score")
    order = F.struct("ingested_at", "poll_id")
    agg = rows.groupBy("id").agg(
        F.countDistinct("poll_id").alias("n_fetches"),
        F.min_by(F.struct("ingested_at", "score"), order).alias("_first"),
        F.max_by(F.struct("ingested_at", "score"), order).alias("_last"))
    return agg.select(
        "id", "n_fetches",
        F.col("_first.ingested_at").alias("first_ingested_at"),
        F.col("_last.ingested_at").alias("last_ingested_at"),
        F.col("_first.score").alias("first_score"),
        F.col("_last.score").alias("last_score"),
        (F.col("_last.score") - F.col("_first.score")).alias("score_gain"))


def missed_posts(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Per forum and UTC creation hour: posts, and posts no poll fetched while they were recent.

    A post counts toward the forum of its latest fetch; it is *missed* when
    none of its fetches passed the recency rule, so the ingest never stored or
    counted it. One partial aggregate per post id (copies and re-fetches
    collapse map-side), then one per forum and hour.
    """
    rows = (with_poll(flatten_raw(raw).select("id", "poll_id", "time", "ingested_at"), polls)
            .withColumn("recent", is_recent()))
    order = F.struct("ingested_at", "poll_id")
    per_post = rows.groupBy("id").agg(
        F.max_by(F.struct("topic", "time"), order).alias("_cur"),
        F.max(F.col("recent").cast("int")).alias("_ever"))
    hour = F.date_trunc("hour", epoch_to_timestamp(F.col("_cur.time")))
    out = (per_post.groupBy(F.col("_cur.topic").alias("topic"), hour.alias("hour"))
           .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("_ever") == 0).alias("n_missed")))
    return out.withColumn("missed_share", F.col("n_missed") / F.col("n_posts"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

_W = f"WITH {NORMALIZED_POSTS_CTE}"

CREATED_PER_HOUR_SQL = f"""{_W}
SELECT topic, date_trunc('hour', to_timestamp(floor(time)::BIGINT) AT TIME ZONE 'UTC') AS hour,
       count(DISTINCT id) AS n_posts
FROM latest GROUP BY ALL"""

TOPIC_DAILY_ACTIVITY_SQL = f"""{_W}
SELECT topic, (ingested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_fetches,
       count(DISTINCT id) AS n_posts, count(DISTINCT poll_id) AS n_polls,
       sum(len(comments))::BIGINT AS n_comments
FROM normalized GROUP BY ALL"""

AUTHOR_ACTIVITY_SQL = f"""{_W}
SELECT author, count(DISTINCT id) AS n_posts, sum(score)::BIGINT AS total_score,
       min(time) AS first_time, max(time) AS last_time
FROM latest WHERE author IS NOT NULL GROUP BY author"""

POLL_STATS_SQL = f"""{_W},
per AS (SELECT poll_id, count(*) AS n_fetched, count(*) FILTER (WHERE recent) AS n_recent
        FROM normalized_full GROUP BY poll_id)
SELECT p.poll_id, p.topic, p.listing, p.started_at AT TIME ZONE 'UTC' AS started_at,
       coalesce(per.n_fetched, 0) AS n_fetched, coalesce(per.n_recent, 0) AS n_recent,
       coalesce(per.n_fetched, 0) >= p.requested AS capped, p.finished_at IS NULL AS crashed,
       (epoch_us(p.finished_at) - epoch_us(p.started_at)) / 1000000.0 AS fetch_seconds
FROM polls p LEFT JOIN per USING (poll_id)"""

INGEST_LAG_SQL = f"""{_W}
SELECT topic, (ingested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n,
       avg(epoch_us(ingested_at) / 1000000.0 - time) AS mean_lag,
       max(epoch_us(ingested_at) / 1000000.0 - time) AS max_lag,
       count(*) FILTER (WHERE NOT recent) AS n_late
FROM normalized_full GROUP BY ALL"""

REFETCH_STATS_SQL = f"""{_W}
SELECT id, count(*) AS n_fetches,
       min(ingested_at) AT TIME ZONE 'UTC' AS first_ingested_at,
       max(ingested_at) AT TIME ZONE 'UTC' AS last_ingested_at,
       arg_min(score, (ingested_at, poll_id)) AS first_score,
       arg_max(score, (ingested_at, poll_id)) AS last_score,
       arg_max(score, (ingested_at, poll_id)) - arg_min(score, (ingested_at, poll_id)) AS score_gain
FROM normalized GROUP BY id"""

MISSED_POSTS_SQL = f"""{_W},
per AS (
    SELECT id, arg_max(topic, (ingested_at, poll_id)) AS topic, arg_max(time, (ingested_at, poll_id)) AS time,
           bool_or(recent) AS ever
    FROM normalized_full GROUP BY id
)
SELECT topic, date_trunc('hour', to_timestamp(floor(time)::BIGINT) AT TIME ZONE 'UTC') AS hour,
       count(*) AS n_posts, count(*) FILTER (WHERE NOT ever) AS n_missed,
       count(*) FILTER (WHERE NOT ever) / count(*) AS missed_share
FROM per GROUP BY ALL"""
