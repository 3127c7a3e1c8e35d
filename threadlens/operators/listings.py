"""Forum listings: newest, trending, highest-scoring and most divisive posts.

Listings rank *current* posts (each post's latest fetch). For one forum the
top k is an ``orderBy(...).limit(k)``, which Spark runs as a distributed
partial top-k (``TakeOrderedAndProject``) so only k rows per partition move.
For every forum at once a ``row_number`` window per forum is filtered to
``<= k``; Spark inserts a per-partition group limit before the shuffle, so a
forum holding a third of all posts still ships only k rows per partition.
Ties always break on ``id`` ascending, so every ranking is a total order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.posts import NORMALIZED_POSTS_CTE, latest_posts

#: Listing kinds, in the order the per-forum report gives them.
LISTINGS = ("new", "hot", "top", "controversial")

#: Age scale of the trending rank, in seconds: 12.5 hours per factor of ten in votes.
HOT_DECAY_S = 45000.0


def hot_rank(score: Column | str = "score", time: Column | str = "time",
             decay_s: float = HOT_DECAY_S) -> Column:
    """``sign(score) * log10(max(|score|, 1)) + time / decay_s``, in double."""
    s = F.col(score) if isinstance(score, str) else score
    t = F.col(time) if isinstance(time, str) else time
    return (F.signum(s) * F.log10(F.greatest(F.abs(s), F.lit(1)).cast("double"))
            + t / F.lit(decay_s))


def divisiveness(ratio: Column | str = "upvote_ratio") -> Column:
    """Distance of the up-vote ratio from an even split, rounded to 6 places."""
    r = F.col(ratio) if isinstance(ratio, str) else ratio
    return F.round(F.abs(r - F.lit(0.5)), 6)


def _with_keys(posts: DataFrame, kind: str) -> tuple[DataFrame, list[Column]]:
    """Adds the listing's derived columns and returns its total sort order."""
    if kind == "new":
        return posts, [F.col("time").desc(), F.col("id").asc()]
    if kind == "hot":
        return posts.withColumn("hot", hot_rank()), [F.col("hot").desc(), F.col("id").asc()]
    if kind == "top":
        return posts, [F.col("score").desc(), F.col("id").asc()]
    if kind == "controversial":
        kept = posts.filter(F.col("upvote_ratio").isNotNull() & ~F.isnan("upvote_ratio"))
        kept = kept.withColumn("_d", divisiveness())
        return kept, [F.col("_d").asc(), F.col("n_comments").desc(), F.col("id").asc()]
    raise ValueError(f"unknown listing type {kind!r}; expected one of {LISTINGS}")


_OUTPUT = {
    "new": ["rank", "id", "title", "score", "time"],
    "hot": ["rank", "id", "title", "score", "time", "hot"],
    "top": ["rank", "id", "title", "score", "time"],
    "controversial": ["rank", "id", "title", "upvote_ratio", "n_comments"],
}


def listing(current: DataFrame, kind: str, topic: str = "AskAnything", k: int = 50) -> DataFrame:
    """The first ``k`` current posts of one forum (canonical name matched ignoring case).

    ``current`` needs the columns of :data:`LISTING_COLUMNS`.
    """
    keyed, order = _with_keys(current.filter(F.lower("topic") == F.lit(topic.lower())), kind)
    top = keyed.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(*_OUTPUT[kind])


#: Columns of the current posts that the listings read.
LISTING_COLUMNS = ["id", "title", "score", "time", "upvote_ratio", "n_comments", "topic"]


def listing_of(raw: DataFrame, polls: DataFrame, kind: str, topic: str = "AskAnything",
               k: int = 50) -> DataFrame:
    """A listing over the latest fetch of every post."""
    return listing(latest_posts(raw, polls, LISTING_COLUMNS), kind, topic, k)


def listing_per_topic(raw: DataFrame, polls: DataFrame, k: int = 10) -> DataFrame:
    """All four listings for every forum, top ``k`` per forum.

    The current posts are computed once and checkpointed to the shared
    checkpoint folder; the four rankings then read that narrow table instead
    of each re-aggregating every landed row.
    """
    current = latest_posts(raw, polls, LISTING_COLUMNS).checkpoint(eager=True)
    parts = []
    for kind in LISTINGS:
        keyed, order = _with_keys(current, kind)
        w = Window.partitionBy("topic").orderBy(*order)
        parts.append(keyed.withColumn("rank", F.row_number().over(w))
                     .filter(F.col("rank") <= k)
                     .select("topic", F.lit(kind).alias("listing"), F.col("rank").cast("int"), "id"))
    return reduce(DataFrame.unionByName, parts)


# --- Reference SQL (DuckDB) ----------------------------------------------------------

_CURRENT = f"WITH {NORMALIZED_POSTS_CTE}"
_T = "lower(topic) = lower('AskAnything')"

LISTING_NEW_SQL = f"""{_CURRENT}
SELECT (row_number() OVER (ORDER BY time DESC, id))::INTEGER AS rank, id, title, score, time
FROM latest WHERE {_T} ORDER BY time DESC, id LIMIT 50"""

LISTING_HOT_SQL = f"""{_CURRENT},
h AS (SELECT *, sign(score) * log10(greatest(abs(score), 1)) + time / 45000.0 AS hot FROM latest WHERE {_T})
SELECT (row_number() OVER (ORDER BY hot DESC, id))::INTEGER AS rank, id, title, score, time, hot
FROM h ORDER BY hot DESC, id LIMIT 50"""

LISTING_TOP_SQL = f"""{_CURRENT}
SELECT (row_number() OVER (ORDER BY score DESC, id))::INTEGER AS rank, id, title, score, time
FROM latest WHERE {_T} ORDER BY score DESC, id LIMIT 50"""

LISTING_CONTROVERSIAL_SQL = f"""{_CURRENT},
c AS (SELECT *, round(abs(upvote_ratio - 0.5), 6) AS d, len(comments)::INTEGER AS n_comments
      FROM latest WHERE {_T} AND upvote_ratio IS NOT NULL AND NOT isnan(upvote_ratio))
SELECT (row_number() OVER (ORDER BY d, n_comments DESC, id))::INTEGER AS rank, id, title, upvote_ratio, n_comments
FROM c ORDER BY d, n_comments DESC, id LIMIT 50"""

LISTING_PER_TOPIC_SQL = f"""{_CURRENT},
c AS (SELECT *, sign(score) * log10(greatest(abs(score), 1)) + time / 45000.0 AS hot,
             round(abs(upvote_ratio - 0.5), 6) AS d, len(comments) AS n_comments FROM latest),
r AS (
    SELECT topic, 'new' AS listing, row_number() OVER (PARTITION BY topic ORDER BY time DESC, id) AS rank, id FROM c
    UNION ALL
    SELECT topic, 'hot', row_number() OVER (PARTITION BY topic ORDER BY hot DESC, id), id FROM c
    UNION ALL
    SELECT topic, 'top', row_number() OVER (PARTITION BY topic ORDER BY score DESC, id), id FROM c
    UNION ALL
    SELECT topic, 'controversial', row_number() OVER (PARTITION BY topic ORDER BY d, n_comments DESC, id), id
    FROM c WHERE upvote_ratio IS NOT NULL AND NOT isnan(upvote_ratio)
)
SELECT topic, listing, rank::INTEGER AS rank, id FROM r WHERE rank <= 10"""
