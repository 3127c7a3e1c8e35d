"""Declared schemas of every table the library reads or writes.

Sources are always read with these schemas (never inferred), so a malformed
file fails or is quarantined instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, FloatType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: Raw posts as a poller lands them: one row per post per poll.
RAW_POSTS = _struct(
    ("id", StringType()),
    ("author", _struct(("name", StringType()))),
    ("name", StringType()),
    ("title", StringType()),
    ("selftext", StringType()),
    ("score", LongType()),
    ("upvote_ratio", DoubleType()),
    ("over_18", BooleanType()),
    ("comments", ArrayType(_struct(("body", StringType())))),
    ("created_utc", DoubleType()),
    ("url", StringType()),
    ("topic", StringType()),
    ("ingested_at", TimestampType()),
    ("poll_id", LongType()),
)

#: Poll log: one row per poll.
POLLS = _struct(
    ("poll_id", LongType()),
    ("topic", StringType()),
    ("listing", StringType()),
    ("requested", LongType()),
    ("interval_s", LongType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
)

#: Separate comment dump: one row per comment per crawl.
COMMENTS = _struct(
    ("comment_id", StringType()),
    ("post_id", StringType()),
    ("pos", LongType()),
    ("author", StringType()),
    ("body", StringType()),
    ("score", LongType()),
    ("created_utc", DoubleType()),
    ("crawled_at", TimestampType()),
)

#: Token vectors: one row per exact, case-sensitive token.
WORD_VECTORS = _struct(
    ("token", StringType()),
    ("vector", ArrayType(FloatType())),
)

#: Flat post record after normalisation (one row per fetch, i.e. per (id, poll_id)).
POSTS = _struct(
    ("id", StringType()),
    ("poll_id", LongType()),
    ("author", StringType()),
    ("full_name", StringType()),
    ("title", StringType()),
    ("text", StringType()),
    ("score", LongType()),
    ("upvote_ratio", DoubleType()),
    ("is_nsfw", BooleanType()),
    ("comments", ArrayType(StringType())),
    ("time", DoubleType()),
    ("url", StringType()),
    ("topic", StringType()),
    ("ingested_at", TimestampType()),
)

POST_COLUMNS = [f.name for f in POSTS.fields]

#: The embedded post store: one row per insert.
STORE = _struct(
    ("id", StringType()),
    ("author", StringType()),
    ("full_name", StringType()),
    ("title", StringType()),
    ("text", StringType()),
    ("score", LongType()),
    ("upvote_ratio", DoubleType()),
    ("is_nsfw", BooleanType()),
    ("comments", ArrayType(StringType())),
    ("time", DoubleType()),
    ("url", StringType()),
    ("topic", StringType()),
    ("ingested_at", TimestampType()),
    ("text_embedded", ArrayType(DoubleType())),
)

STORE_COLUMNS = [f.name for f in STORE.fields]

#: Embedded fetches as the ingest job produces them (posts plus embedding).
EMBEDDED_POSTS_COLUMNS = POST_COLUMNS + ["text_embedded"]

#: Free texts sent for scoring.
TEXT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("submitted_at", TimestampType()),
    ("text", StringType()),
)

#: Metric points as the activity sink records them.
POINTS = _struct(
    ("measurement", StringType()),
    ("tag", StringType()),
    ("ts", TimestampType()),
    ("id", StringType()),
    ("author", StringType()),
    ("score", LongType()),
    ("upvote_ratio", DoubleType()),
    ("created", StringType()),
)

POINT_COLUMNS = [f.name for f in POINTS.fields]

#: Width of the word vectors in the reference SQL, and of embeddings when the word-vector table is empty.
VECTOR_DIM = 16
