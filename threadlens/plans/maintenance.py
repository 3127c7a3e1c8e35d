"""Looking after the post store: newer targets, newer embeddings, another format.

``refresh_targets`` brings score, up-vote ratio and adult flag up to date in
place, ``reembed_store`` writes the whole store anew with other word vectors,
and ``migrate_store`` copies it to another format and proves the copy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType, TimestampType

from threadlens.functions.text import thread_tokens
from threadlens.operators.embedding import mean_vectors, token_occurrences
from threadlens.operators.posts import flatten_raw
from threadlens.schema import STORE
from threadlens.session import require_checkpoint_dir, staged, use_utc
from threadlens.sources.store import created_date
from threadlens.sources.versions import write_version

#: What the models learn from, and what changes after a post was stored.
TARGETS = ["score", "upvote_ratio", "is_nsfw"]

_FOLDERS = ["created_date", "run"]


# --- targets -------------------------------------------------------------------------

def latest_targets(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Per post id, the latest known value of each target over the store and all fetches.

    A value that is null or NaN is not known. Among equal times a fetch counts
    more than a stored row, then the greater ``poll_id``. Only narrow columns
    are shuffled, one row per post and partition.
    """
    seen = ["id", "ingested_at", *TARGETS]
    sightings = stored.select(*seen, F.lit(0).alias("fetched"), F.lit(None).cast("long").alias("poll_id")).unionByName(
        flatten_raw(raw).select(*seen, F.lit(1).alias("fetched"), "poll_id"))

    def latest(target: str) -> Column:
        known = F.col(target).isNotNull()
        if target == "upvote_ratio":
            known = known & ~F.isnan(target)
        return F.max_by(target, F.when(known, F.struct("ingested_at", "fetched", "poll_id", target))).alias(f"new_{target}")

    return sightings.groupBy("id").agg(*map(latest, TARGETS))


def refresh_targets(spark: SparkSession, raw: DataFrame, store_path: str) -> int:
    """Give all stored rows of a post its latest targets; returns how many store folders were rewritten.

    A folder holds one ingest run's rows of one creation date. Only folders in
    which a value changes are rewritten, all at once when the new files are
    complete, so a second run rewrites none. A target that no sighting has
    stays as it is in each row.
    """
    use_utc(spark)
    require_checkpoint_dir(spark)
    stored = spark.read.parquet(store_path)
    latest = latest_targets(stored, raw)
    narrow = stored.select("id", *TARGETS, *_FOLDERS).join(latest, "id")
    changes = [F.col(f"new_{t}").isNotNull() & ~F.col(f"new_{t}").eqNullSafe(F.col(t)) for t in TARGETS]
    changed = narrow.filter(changes[0] | changes[1] | changes[2])
    new_values = changed.select("id", *[f"new_{t}" for t in TARGETS]).distinct()
    # Folders are bounded by dates and runs; the new values outlive the files they were read from.
    folders = changed.select(*_FOLDERS).distinct().checkpoint()
    touched = folders.count()
    if touched:
        rows = stored.join(F.broadcast(folders) if touched < 100_000 else folders, _FOLDERS, "left_semi")
        rows = rows.join(new_values, "id", "left")
        rows = rows.withColumns({t: F.coalesce(f"new_{t}", t) for t in TARGETS}).select(stored.columns)
        rows = staged(rows, "refreshed")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_FOLDERS).parquet(store_path)
    return touched


# --- embeddings ----------------------------------------------------------------------

def reembedded(stored: DataFrame, vectors: DataFrame) -> DataFrame:
    """Stored rows with the mean of the given word vectors over body and comments; token-less rows are left out.

    Means are taken per distinct body and comments, so rows that agree in them
    get equal embeddings, and no text is shuffled.
    """
    content = F.sha2(F.to_json(F.struct("text", "comments")), 256)
    threads = stored.select(content.alias("content"), thread_tokens("text", "comments").alias("tokens"))
    means = mean_vectors(token_occurrences(threads, ["content"]), ["content"], vectors).drop("n_tokens")
    joined = stored.drop("text_embedded").withColumn("content", content).join(means, "content")
    return joined.select(stored.columns)


def reembed_store(spark: SparkSession, store_path: str, vectors: DataFrame, root: str) -> str:
    """Write the store anew, embedded with ``vectors``, as the current version under ``root``.

    Returns the new version's path. The store that is read stays as it is, and
    readers of ``current_version(spark, root)`` see the new one when it is complete.
    """
    use_utc(spark)
    return write_version(reembedded(spark.read.parquet(store_path), vectors), root, _FOLDERS)


# --- formats -------------------------------------------------------------------------

@dataclass(frozen=True)
class Place:
    """A table in any format that the session can read and write.

    ``typed`` says that the format takes a schema when it is read, as files do
    and databases don't.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)
    typed: bool = True

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        found = (reader.schema(schema) if self.typed else reader).load()
        return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def write(self, rows: DataFrame) -> None:
        """Write all rows; fails if the place holds something already."""
        rows.write.format(self.format).options(**self.options).mode("error").save()


def json_documents(path: str) -> Place:
    """Line-delimited JSON that keeps microseconds."""
    return Place("json", {"path": path, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def _exact(value: Column, kind: DataType) -> Column:
    """A form in which two values are equal only if they are the same; NaN is."""
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _exact(x, kind.elementType))
    if isinstance(kind, (DoubleType, FloatType)):
        return value.cast("string")
    return F.unix_micros(value) if isinstance(kind, TimestampType) else value


def compare_stores(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per creation date, the rows on each side and those without an equal partner on the other.

    Each row pairs once, so of three equal rows against one, two are missing.
    Rows are compared over all columns by a digest, and only digests are shuffled.
    """
    def digests(rows: DataFrame, side: str) -> DataFrame:
        values = F.struct(*[_exact(F.col(f.name), f.dataType).alias(f.name) for f in source.schema.fields])
        other = "n_target" if side == "n_source" else "n_source"
        return rows.select(created_date().alias("created_date"),
                           F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256).alias("row"),
                           F.lit(1).alias(side), F.lit(0).alias(other))

    both = digests(source, "n_source").unionByName(digests(target, "n_target"))
    each = both.groupBy("created_date", "row").agg(F.sum("n_source").alias("s"), F.sum("n_target").alias("t"))
    return each.groupBy("created_date").agg(
        F.sum("s").alias("n_source"), F.sum("t").alias("n_target"),
        F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))).alias("n_extra"))


def migrate_store(spark: SparkSession, source: Place, target: Place) -> DataFrame:
    """Copy every stored row to another place, read it back, and compare; see :func:`compare_stores`."""
    use_utc(spark)
    target.write(source.read(spark, STORE))
    return compare_stores(source.read(spark, STORE), target.read(spark, STORE))
