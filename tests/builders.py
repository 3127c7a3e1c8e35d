"""Small hand-built tables for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from threadlens.schema import POLLS, RAW_POSTS, STORE, WORD_VECTORS

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def raw_post(id: str, poll_id: int, created: float, ingested: float, *, text: str | None = "",
             comments=None, author: str | None = "someone", score: int = 1, ratio: float | None = 0.5,
             nsfw: bool | None = False, topic: str = "Forum", title: str = "title") -> tuple:
    author_struct = None if author is None else (author,)
    comment_structs = None if comments is None else [(c,) for c in comments]
    return (id, author_struct, f"t3_{id}", title, text, score, ratio, nsfw, comment_structs, float(created),
            f"https://example.org/{id}", topic, ts(ingested), poll_id)


def raw_posts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_POSTS)


def polls(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (poll_id, topic, interval_s[, started, finished])."""
    full = []
    for r in rows:
        poll_id, topic, interval = r[:3]
        started = ts(r[3]) if len(r) > 3 else ts(0)
        finished = ts(r[4]) if len(r) > 4 and r[4] is not None else None
        full.append((poll_id, topic, "new", 50, interval, started, finished))
    return spark.createDataFrame(full, POLLS)


def vectors(spark: SparkSession, table: dict[str, list[float]]) -> DataFrame:
    return spark.createDataFrame(list(table.items()), WORD_VECTORS)


def store_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Store rows from dicts; missing fields take simple defaults."""
    out = []
    for i, r in enumerate(rows):
        out.append((r.get("id", f"p{i:05d}"), r.get("author", "a"), r.get("full_name", "t3_x"),
                    r.get("title", "t"), r.get("text", "x"), r.get("score", 0), r.get("upvote_ratio", 0.5),
                    r.get("is_nsfw", False), r.get("comments", []), float(r.get("time", i)),
                    r.get("url", "u"), r.get("topic", "Forum"), ts(r.get("ingested_at", 1000 + i)),
                    r.get("text_embedded", [0.0, 0.0])))
    return spark.createDataFrame(out, STORE)
