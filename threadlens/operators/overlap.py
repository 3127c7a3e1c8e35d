"""Which forums share their users.

The users of all forums form one inverted list: each user with the forums they
take part in. Users with the same forums are counted together before any pair is
made, so a pair of forums appears once for each distinct set of forums, however
many users share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.comments import LATEST_COMMENTS_CTE, latest_comments
from threadlens.operators.posts import NORMALIZED_POSTS_CTE, latest_posts


def forum_users(raw: DataFrame, polls: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (topic, author) of posts and of the comments on them; unknown forums and authors are left out."""
    posts = latest_posts(raw, polls, ["id", "author", "topic"]).filter(F.col("topic").isNotNull())
    written = latest_comments(comments, ["post_id", "author"]).filter(F.col("author").isNotNull())
    # One row per post and author, so that a busy account crosses the join once a post.
    written = written.distinct().join(posts.select(F.col("id").alias("post_id"), "topic"), "post_id")
    both = posts.select("topic", "author").unionByName(written.select("topic", "author"))
    return both.filter(F.col("author").isNotNull()).distinct()


def topic_overlap(raw: DataFrame, polls: DataFrame, comments: DataFrame) -> DataFrame:
    """Per pair of forums with a common user: n_a, n_b, n_shared and jaccard; topic_a comes before topic_b.

    A user in every forum makes one long list. Its pairs are dealt out by their
    first forum before they are made, so no task makes them all.
    """
    lists = forum_users(raw, polls, comments).groupBy("author").agg(F.sort_array(F.collect_set("topic")).alias("topics"))
    sets = lists.groupBy("topics").agg(F.count(F.lit(1)).alias("m"))
    totals = sets.select(F.explode("topics").alias("topic"), "m").groupBy("topic").agg(F.sum("m").alias("n"))
    firsts = sets.select("m", "topics", F.posexplode("topics").alias("at", "topic_a"))
    firsts = firsts.select("m", "topic_a", F.slice("topics", F.col("at") + 2, F.size("topics")).alias("others"))
    pairs = firsts.filter(F.size("others") > 0).repartition("topic_a").select("m", "topic_a", F.explode("others").alias("topic_b"))
    shared = pairs.groupBy("topic_a", "topic_b").agg(F.sum("m").alias("n_shared"))
    out = (shared.join(totals.select(F.col("topic").alias("topic_a"), F.col("n").alias("n_a")), "topic_a")
           .join(totals.select(F.col("topic").alias("topic_b"), F.col("n").alias("n_b")), "topic_b"))
    return out.select("topic_a", "topic_b", "n_a", "n_b", "n_shared",
                      (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("jaccard"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

TOPIC_OVERLAP_SQL = f"""WITH {NORMALIZED_POSTS_CTE}, {LATEST_COMMENTS_CTE},
users AS (
    SELECT topic, author FROM latest WHERE topic IS NOT NULL AND author IS NOT NULL
    UNION
    SELECT l.topic, c.author FROM lc c JOIN latest l ON l.id = c.post_id
    WHERE l.topic IS NOT NULL AND c.author IS NOT NULL
),
sizes AS (SELECT topic, count(*) AS n FROM users GROUP BY topic),
shared AS (
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_shared
    FROM users a JOIN users b ON a.author = b.author AND a.topic < b.topic GROUP BY ALL
)
SELECT topic_a, topic_b, a.n AS n_a, b.n AS n_b, n_shared, n_shared / (a.n + b.n - n_shared) AS jaccard
FROM shared JOIN sizes a ON a.topic = topic_a JOIN sizes b ON b.topic = topic_b"""
