"""Structured Streaming versions of the ingest, de-duplication and live counts.

Landed dumps are read as a file stream with the declared schema. Each query
keeps a checkpoint and resumes from it after a stop. Late files lose nothing in
the ingest, forum-count and scoring streams: copies are recognised by what is
already stored, or when results are read. The new-post and minute-count
streams bound their state by a watermark on ingest time, as their results are
final once written; ``dropped_late`` reports how many rows came too late.

Sinks are written from ``foreachBatch`` with dynamic partition overwrite,
partitioned by the micro-batch id: a micro-batch replayed after a failure
rewrites exactly its own partitions, so replays add no rows. A sink error
raises, failing the batch so that it is replayed on restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from threadlens.models import registry
from threadlens.operators.posts import FETCH_KEY, flatten_raw, is_recent, with_poll
from threadlens.plans.ingest import embedded_fetches, points_with_order
from threadlens.plans.scoring import score_texts
from threadlens.schema import POST_COLUMNS, RAW_POSTS, TEXT_REQUESTS
from threadlens.session import use_utc
from threadlens.sources import store as S
from threadlens.sources.landed import CORRUPT_COLUMN, LANDED_TIMESTAMP_FORMAT, landed_schema, quarantine

#: Default watermark delay on ingest time.
DEFAULT_WATERMARK = "1 hour"


def landed_stream(spark: SparkSession, path: str, fmt: str = "json",
                  max_files_per_trigger: int | None = None, with_bad_lines: bool = False) -> DataFrame:
    """Landed raw posts as a stream with the declared schema.

    ``with_bad_lines`` keeps lines that do not parse, for the caller to
    quarantine; they are left out otherwise.
    """
    use_utc(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        stream = (reader.schema(landed_schema()).option("mode", "PERMISSIVE")
                  .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
                  .option("timestampFormat", LANDED_TIMESTAMP_FORMAT).json(path))
        return stream if with_bad_lines else stream.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    stream = reader.schema(RAW_POSTS).format(fmt).load(path)
    return stream.withColumn(CORRUPT_COLUMN, F.lit(None).cast("string")) if with_bad_lines else stream


def dropped_late(query: StreamingQuery) -> int:
    """Rows that the query's recent micro-batches dropped because they came behind the watermark."""
    return sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress
               for state in progress["stateOperators"])


def _start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _label(batch: DataFrame, name: str, batch_id: int) -> str:
    """A name for a micro-batch that no other stream uses.

    Spark keeps a query's id in its checkpoint. It stays the same after a
    restart, and is new once the checkpoint's folder has been emptied.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query:
        raise RuntimeError("a micro-batch can only be named while its streaming query runs")
    return f"{name}-{query}-{batch_id:012d}"


def _current(polls: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    return polls() if callable(polls) else polls


def _with_waiting(batch: DataFrame, polls: DataFrame, path: str, label: str) -> tuple[DataFrame, Callable[[], None]]:
    """The batch's posts of logged polls and those of earlier batches whose poll is logged by now.

    Posts of polls that the log lacks wait under ``path``, by poll. The
    function that is returned as well notes which polls were let go; call it
    when the sinks hold their posts, and later batches leave those folders alone.
    """
    logged = polls.select("poll_id").distinct()
    _write_batch(batch.join(logged, "poll_id", "left_anti").select(batch.columns), path, label, ["poll_id"])
    known = batch.join(logged, "poll_id", "left_semi").select(batch.columns)
    spark, done = batch.sparkSession, f"{path}_released"
    try:
        waiting = spark.read.parquet(path).filter(F.col("batch") != label)
    except AnalysisException:
        return known, lambda: None
    waiting = waiting.withColumn("poll_id", F.col("poll_id").cast("long"))
    ready = waiting.select("poll_id").distinct().join(logged, "poll_id", "left_semi")
    try:
        ready = ready.join(spark.read.parquet(done).filter(F.col("batch") != label), "poll_id", "left_anti")
    except AnalysisException:
        pass  # no poll was let go so far
    found = [row["poll_id"] for row in ready.select("poll_id").collect()]  # polls logged since the last batch
    if not found:
        return known, lambda: None

    def release() -> None:
        _write_batch(spark.createDataFrame([(poll,) for poll in found], "poll_id long"), done, label)

    return known.unionByName(waiting.filter(F.col("poll_id").isin(found)).select(batch.columns)), release


def _write_batch(df: DataFrame, path: str, label: str, by: list[str] | None = None) -> None:
    """Write a micro-batch's rows, replacing what the same micro-batch wrote before."""
    (df.withColumn("batch", F.lit(label)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by or [], "batch").parquet(path))


def _write_new(rows: DataFrame, path: str, label: str, key: list[str], at: str) -> None:
    """Write the rows whose key no other micro-batch has written, by the date of ``at``.

    Rows with one key share that time, so only the dates that occur in
    ``rows`` are read.
    """
    rows = rows.withColumn("day", F.to_date(at))
    days = [row["day"] for row in rows.select("day").distinct().collect()]
    try:
        written = rows.sparkSession.read.parquet(path).filter(F.col("day").isin(days) & (F.col("batch") != label))
        rows = rows.join(written.select(*key), key, "left_anti").select(rows.columns)
    except AnalysisException:
        pass  # nothing was written so far
    _write_batch(rows, path, label, ["day"])


def start_ingest(spark: SparkSession, landed_path: str, polls: DataFrame | Callable[[], DataFrame],
                 vectors: DataFrame, store_path: str, points_path: str, checkpoint: str, name: str = "ingest",
                 fmt: str = "json", max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = "5 minutes", dim: int | None = None) -> StreamingQuery:
    """Ingest as a stream: every micro-batch writes its points and its embedded posts.

    Pass ``polls`` as a function that reads the poll log, and each micro-batch
    sees the polls logged by then. Posts of unlogged polls wait beside the
    store (``<store_path>_waiting``) until a later micro-batch finds their
    poll. Lines that do not parse go to ``<store_path>_quarantine``. Fetches
    already stored are not stored again, however late their copies arrive. A
    batch without a token-bearing post writes points only.
    """
    landed = landed_stream(spark, landed_path, fmt, max_files_per_trigger, with_bad_lines=True)
    base = store_path.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        label, log = _label(batch, name, batch_id), _current(polls)
        batch = batch.persist()
        try:
            quarantine(batch, f"{base}_quarantine", label)
            good = batch.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
            ready, release = _with_waiting(good, log, f"{base}_waiting", label)
            S.write_points(points_with_order(ready, log), points_path, label)
            rows = embedded_fetches(ready, log, vectors, dim).persist()
            try:
                new = S.not_stored(rows, store_path, label)
                if not new.isEmpty():
                    S.append_store(new, store_path, label, check_stored=False)
            finally:
                rows.unpersist()
            release()
        finally:
            batch.unpersist()

    return _start(landed, handle, checkpoint, name, available_now, processing_time)


def start_new_posts(spark: SparkSession, landed_path: str, polls: DataFrame | Callable[[], DataFrame],
                    out_path: str, checkpoint: str, name: str = "new_posts", fmt: str = "json",
                    max_files_per_trigger: int | None = None, watermark: str = DEFAULT_WATERMARK,
                    available_now: bool = True, processing_time: str | None = "5 minutes") -> StreamingQuery:
    """Recent fetches, each post id handled once: its earliest fetch by ``(ingested_at, poll_id)``.

    The stream drops replayed fetches, with state bounded by the watermark.
    Each micro-batch writes the earliest fetch of every id it brings, and
    reading picks the earliest of those. Pass ``polls`` as a function to read
    the poll log anew in each micro-batch; posts of unlogged polls wait under
    ``<out_path>_waiting`` until a later micro-batch finds their poll.
    """
    stream = (landed_stream(spark, landed_path, fmt, max_files_per_trigger)
              .withWatermark("ingested_at", watermark).dropDuplicatesWithinWatermark(FETCH_KEY))
    base = out_path.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        label, log = _label(batch, name, batch_id), _current(polls)
        batch = batch.persist()
        try:
            ready, release = _with_waiting(batch, log, f"{base}_waiting", label)
            recent = with_poll(flatten_raw(ready), log).filter(is_recent()).select(*POST_COLUMNS)
            _write_new(_earliest(recent), out_path, label, FETCH_KEY, "ingested_at")
            release()
        finally:
            batch.unpersist()

    return _start(stream, handle, checkpoint, name, available_now, processing_time)


def _earliest(posts: DataFrame) -> DataFrame:
    """The fetch of each post id with the smallest ``(ingested_at, poll_id)``."""
    first = posts.groupBy("id").agg(F.min_by(F.struct(*[c for c in POST_COLUMNS if c != "id"]),
                                             F.struct("ingested_at", "poll_id")).alias("_r"))
    return first.select("id", "_r.*").select(*POST_COLUMNS)


def read_new_posts(spark: SparkSession, out_path: str) -> DataFrame:
    """Posts handled by :func:`start_new_posts`, one per id."""
    return _earliest(spark.read.parquet(out_path))


def start_minute_counts(spark: SparkSession, landed_path: str, polls: DataFrame | Callable[[], DataFrame],
                        out_path: str, checkpoint: str, name: str = "minute_counts", fmt: str = "json",
                        max_files_per_trigger: int | None = None, watermark: str = "10 minutes",
                        available_now: bool = True, processing_time: str | None = "1 minute") -> StreamingQuery:
    """Live points per one-minute window of ingest time, emitted once a window is complete.

    The stream holds the distinct fetches of open windows; append mode emits
    them once the watermark has passed the window's end. Recent ones are
    written as points, which reading counts. ``polls`` is used as in
    :func:`start_new_posts`: points of a poll logged late join their window
    with the first micro-batch that finds the poll.
    """
    # The watermark is taken on every arriving row, so any later arrival (the next poll) closes earlier windows.
    stream = landed_stream(spark, landed_path, fmt, max_files_per_trigger).withWatermark("ingested_at", watermark)
    window = F.window("ingested_at", "1 minute").alias("w")
    at = F.timestamp_micros(F.unix_micros("ingested_at")).alias("at")  # a plain value; the window is the event time
    fetched = (flatten_raw(stream).groupBy(window, *FETCH_KEY, "time", at)
               .agg(F.count(F.lit(1)).alias("copies"))
               .select(F.col("w.start").alias("window_start"), *FETCH_KEY, "time", F.col("at").alias("ingested_at")))
    base = out_path.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        label, log = _label(batch, name, batch_id), _current(polls)
        batch = batch.persist()
        try:
            ready, release = _with_waiting(batch, log, f"{base}_waiting", label)
            points = with_poll(ready, log).filter(is_recent()).select("window_start", F.col("id").alias("tag"),
                                  F.date_trunc("second", "ingested_at").alias("ts")).distinct()
            _write_new(points, out_path, label, ["tag", "ts"], "ts")
            release()
        finally:
            batch.unpersist()

    return _start(fetched, handle, checkpoint, name, available_now, processing_time)


def read_minute_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Points per window that has any, each ``(tag, ts)`` once."""
    points = spark.read.parquet(out_path).select("window_start", "tag", "ts").distinct()
    return points.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))


def start_topic_counts(spark: SparkSession, landed_path: str, out_path: str, checkpoint: str,
                       name: str = "topic_counts", fmt: str = "json", max_files_per_trigger: int | None = None,
                       available_now: bool = True, processing_time: str | None = "5 minutes") -> StreamingQuery:
    """Fetch keys by five-minute ingest window; forums and exact distinct counts come in on reading.

    No row is too late: copies count once because reading counts distinct keys,
    and a poll may be logged after its posts have landed.
    """
    landed = landed_stream(spark, landed_path, fmt, max_files_per_trigger)
    keyed = landed.select(F.window("ingested_at", "5 minutes").start.alias("window_start"), *FETCH_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.distinct(), out_path, _label(batch, name, batch_id))

    return _start(keyed, handle, checkpoint, name, available_now, processing_time)


def read_topic_counts(spark: SparkSession, out_path: str, polls: DataFrame) -> DataFrame:
    """Fetches and posts per forum and window, with forums from the poll log as it is now."""
    table = spark.read.parquet(out_path).join(polls.select("poll_id", "topic"), "poll_id", "left")
    return (table.groupBy("topic", "window_start")
            .agg(F.countDistinct("id", "poll_id").alias("n_fetches"), F.countDistinct("id").alias("n_posts")))


def requests_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(TEXT_REQUESTS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def start_score_texts(spark: SparkSession, requests_path: str, vectors: DataFrame, model_root: str,
                      out_path: str, checkpoint: str, name: str = "score_texts", fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str | None = "1 minute") -> StreamingQuery:
    """Score free texts as they arrive; the newest saved version is loaded once for the query."""
    saved = registry.load_version(spark, model_root)
    stream = requests_stream(spark, requests_path, fmt, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_texts(spark, batch, vectors, model_root, saved)
        _write_batch(scored, out_path, _label(batch, name, batch_id))

    return _start(stream, handle, checkpoint, name, available_now, processing_time)


def read_scored_texts(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per request id (a retry scored twice gives the same predictions)."""
    table = spark.read.parquet(out_path)
    return table.dropDuplicates(["request_id"]).select(
        "request_id", "score_pred", "nsfw_pred", "upvote_class_pred")
