"""The separate comment dump: latest crawl per comment, threads and per-post stats.

The dump is re-crawled, so an edited comment appears again with the same id
and a later ``crawled_at``. Each comment is first reduced to its latest crawl
(a partial ``max_by`` aggregate), then grouped per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.timefmt import epoch_to_timestamp
from threadlens.operators.posts import latest_by, latest_posts

#: Comment bodies that mark a removed comment.
REMOVED_BODIES = ["[deleted]", "[removed]"]

_COMMENT_COLUMNS = ["comment_id", "post_id", "pos", "author", "body", "score", "created_utc", "crawled_at"]


def latest_comments(comments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per comment: its latest crawl, all columns (or the ``columns`` asked for) unchanged."""
    wanted = list(columns or _COMMENT_COLUMNS)
    payload = list(dict.fromkeys(["comment_id", "crawled_at", *wanted]))
    return latest_by(comments.select(*payload), ["comment_id"], ["crawled_at"], payload).select(*wanted)


def attach_comments(raw: DataFrame, comments: DataFrame) -> DataFrame:
    """Each post's ordered comment bodies from the dump (``[]`` when it has none).

    Bodies are ordered by ``(pos, comment_id)`` with null bodies left out.
    Comments of posts not among the fetched posts are dropped by the join.
    """
    ids = raw.select("id").distinct()
    kept = latest_comments(comments, ["comment_id", "post_id", "pos", "body"]).filter(F.col("body").isNotNull())
    threads = (kept.groupBy("post_id")
               .agg(F.array_sort(F.collect_list(F.struct("pos", "comment_id", "body"))).alias("_c"))
               .select(F.col("post_id").alias("id"),
                       F.transform("_c", lambda c: c["body"]).alias("comments")))
    joined = ids.join(threads, "id", "left")
    return joined.select("id", F.coalesce("comments", F.array().cast("array<string>")).alias("comments"))


def comment_thread_stats(comments: DataFrame) -> DataFrame:
    """Per post in the dump: comments, removed ones, distinct commenters, score, last time."""
    latest = latest_comments(comments, ["post_id", "author", "body", "score", "created_utc"])
    removed = F.col("body").isNull() | F.col("body").isin(*REMOVED_BODIES)
    return (latest.groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("n_comments"),
                 F.count_if(removed).alias("n_removed"),
                 F.countDistinct("author").alias("n_authors"),
                 F.sum("score").cast("long").alias("total_score"),
                 F.max("created_utc").alias("last_comment_time")))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

LATEST_COMMENTS_CTE = """lc AS (
    SELECT * FROM post_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY crawled_at DESC) = 1
)"""

LATEST_COMMENTS_SQL = f"""WITH {LATEST_COMMENTS_CTE}
SELECT comment_id, post_id, pos, author, body, score, created_utc, crawled_at AT TIME ZONE 'UTC' AS crawled_at
FROM lc"""

ATTACH_COMMENTS_SQL = f"""WITH {LATEST_COMMENTS_CTE},
t AS (SELECT post_id AS id, list(body ORDER BY pos, comment_id) AS comments
      FROM lc WHERE body IS NOT NULL GROUP BY post_id)
SELECT s.id, coalesce(t.comments, []::VARCHAR[]) AS comments
FROM (SELECT DISTINCT id FROM submissions) s LEFT JOIN t USING (id)"""

COMMENT_THREAD_STATS_SQL = f"""WITH {LATEST_COMMENTS_CTE}
SELECT post_id, count(*) AS n_comments,
       count(*) FILTER (WHERE body IS NULL OR body IN ('[deleted]', '[removed]')) AS n_removed,
       count(DISTINCT author) AS n_authors, sum(score)::BIGINT AS total_score,
       max(created_utc) AS last_comment_time
FROM lc GROUP BY post_id"""


def comment_activity_per_hour(raw: DataFrame, polls: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments per forum and UTC hour of writing, from the latest crawl of each comment.

    A comment counts toward the current forum of its post; comments of posts
    never fetched are left out. The join is on the post id: Spark broadcasts
    the post side while it is small and otherwise sort-merges, with adaptive
    skew handling splitting a post that holds a large share of the comments.
    """
    posts = latest_posts(raw, polls, ["id", "topic"]).withColumnRenamed("id", "post_id")
    latest = latest_comments(comments, ["post_id", "body", "created_utc"])
    removed = F.col("body").isNull() | F.col("body").isin(*REMOVED_BODIES)
    joined = latest.join(posts, "post_id", "inner")
    return (joined.groupBy("topic", F.date_trunc("hour", epoch_to_timestamp("created_utc")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_comments"),
                 F.countDistinct("post_id").alias("n_posts"),
                 F.count_if(removed).alias("n_removed")))


COMMENT_ACTIVITY_PER_HOUR_SQL = f"""WITH {LATEST_COMMENTS_CTE},
fetched AS (SELECT DISTINCT ON (id, poll_id) * FROM submissions),
cur AS (
    SELECT f.id AS post_id, p.topic FROM fetched f LEFT JOIN polls p USING (poll_id)
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY f.ingested_at DESC, f.poll_id DESC) = 1
)
SELECT cur.topic, date_trunc('hour', to_timestamp(floor(lc.created_utc)::BIGINT) AT TIME ZONE 'UTC') AS hour,
       count(*) AS n_comments, count(DISTINCT lc.post_id) AS n_posts,
       count(*) FILTER (WHERE lc.body IS NULL OR lc.body IN ('[deleted]', '[removed]')) AS n_removed
FROM lc JOIN cur USING (post_id) GROUP BY ALL"""
