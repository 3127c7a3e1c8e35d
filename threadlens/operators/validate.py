"""Rule checks on landed fetches, so bad rows can be quarantined before ingest.

Every rule is a boolean column; a fetch gets one output row per broken rule.
The rules only flag rows: deleted authors, empty or removed bodies and
negative scores are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.posts import FETCH_KEY

#: Names of the rules, in report order.
RULE_NAMES = ["unknown_poll", "topic_mismatch", "ratio_missing", "ratio_range", "flag_missing",
              "comments_missing", "created_after_ingest"]


def rules() -> dict:
    """Rule name -> broken-when predicate over a fetch joined to its poll.

    ``_poll_known`` is null when the poll is not in the poll log.
    """
    return {
        "unknown_poll": F.col("_poll_known").isNull(),
        "topic_mismatch": F.lower("topic") != F.lower("poll_topic"),
        "ratio_missing": F.col("upvote_ratio").isNull() | F.isnan("upvote_ratio"),
        "ratio_range": (~F.isnan("upvote_ratio")) & ((F.col("upvote_ratio") < 0) | (F.col("upvote_ratio") > 1)),
        "flag_missing": F.col("over_18").isNull(),
        "comments_missing": F.col("comments").isNull(),
        "created_after_ingest": F.col("created_utc") > F.unix_micros("ingested_at") / F.lit(1_000_000.0),
    }


def _checked(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Landed rows with the array of rules they break, only rows breaking at least one.

    Rules are evaluated on the scan side (the poll log joins by key, broadcast
    while small), so valid rows never cross a shuffle; copies of a fetch are
    identical and break the same rules, so de-duplicating only the offending
    rows afterwards gives one row per broken fetch.
    """
    poll_info = polls.select("poll_id", F.col("topic").alias("poll_topic"),
                             F.lit(True).alias("_poll_known"))
    joined = raw.join(poll_info, "poll_id", "left")
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules().items()]),
        lambda r: r.isNotNull())
    return joined.withColumn("reasons", reasons).filter(F.size("reasons") > 0)


def validate_submissions(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per ``(id, poll_id, reason)`` broken."""
    broken = _checked(raw, polls).select(*FETCH_KEY, "reasons").dropDuplicates(FETCH_KEY)
    return broken.select("id", "poll_id", F.explode("reasons").alias("reason"))


def quarantine_rows(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Offending landed rows (one per fetch), unchanged, with the array of rules they break."""
    return _checked(raw, polls).dropDuplicates(FETCH_KEY).select(*raw.columns, "reasons")


def write_quarantine(raw: DataFrame, polls: DataFrame, path: str) -> None:
    """Write offending rows, unchanged, with their reasons to a quarantine table (Parquet)."""
    quarantine_rows(raw, polls).write.mode("overwrite").parquet(path)


def quarantine_reasons(quarantined: DataFrame) -> DataFrame:
    """One row per ``(id, poll_id, reason)`` of a quarantine table."""
    return quarantined.select("id", "poll_id", F.explode("reasons").alias("reason"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

VALIDATE_SUBMISSIONS_SQL = """WITH f AS (SELECT DISTINCT ON (id, poll_id) * FROM submissions),
j AS (SELECT f.*, p.topic AS poll_topic, p.poll_id IS NOT NULL AS known
      FROM f LEFT JOIN polls p USING (poll_id)),
r AS (
    SELECT id, poll_id, 'unknown_poll' AS reason FROM j WHERE NOT known
    UNION ALL SELECT id, poll_id, 'topic_mismatch' FROM j WHERE lower(topic) <> lower(poll_topic)
    UNION ALL SELECT id, poll_id, 'ratio_missing' FROM j WHERE upvote_ratio IS NULL OR isnan(upvote_ratio)
    UNION ALL SELECT id, poll_id, 'ratio_range' FROM j
        WHERE NOT isnan(upvote_ratio) AND (upvote_ratio < 0 OR upvote_ratio > 1)
    UNION ALL SELECT id, poll_id, 'flag_missing' FROM j WHERE over_18 IS NULL
    UNION ALL SELECT id, poll_id, 'comments_missing' FROM j WHERE comments IS NULL
    UNION ALL SELECT id, poll_id, 'created_after_ingest' FROM j
        WHERE created_utc > epoch_us(ingested_at) / 1000000.0
)
SELECT id, poll_id, reason FROM r"""
