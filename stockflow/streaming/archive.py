"""The raw event archive: Parquet partitioned by event date and kind, fed by streams.

The archive is written by Spark's file sink, whose commit log
(``_spark_metadata``) makes each micro-batch appear exactly once; a restart on
the same checkpoint resumes after the last committed batch. Readers must read
the archive root so that only committed files are seen.

Each entry of that log lists the whole archive, not only the files of its batch.
So the newest one alone tells what the archive holds, and ``compaction`` can swap
files by replacing it. The log stays short as long as files are merged from time to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.schema import NORMALIZED_EVENT_COLUMNS, NORMALIZED_EVENT_SCHEMA
from stockflow.sources.jsonl import parse_lines
from stockflow.sources.messages import MESSAGE_ID, decode_values

# Lateness declared on event time; nothing stateful follows it in the archive,
# so late rows are still written.
EVENT_WATERMARK = "15 minutes"
PARTITION_COLUMNS = ("event_date", "event_type")
_LOG_INTERVAL = "spark.sql.streaming.fileSink.log.compactInterval"


def log_folder(archive_root: str) -> str:
    """Where the file sink keeps the log of an archive."""
    return f"{archive_root.rstrip('/')}/_spark_metadata"


def newest_log_entry(spark: SparkSession, archive_root: str) -> tuple[int, bool, str] | None:
    """Number and text of the newest log entry, and whether it lists the whole archive; None without a log."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(log_folder(archive_root))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    numbered = [(int(n.split(".")[0]), n.endswith(".compact"), n) for n in names if n.removesuffix(".compact").isdigit()]
    if not numbered:
        return None
    number, whole, name = max(numbered)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, name))
    try:
        return number, whole, jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def decode_stream(messages: DataFrame, deduplicate: bool = False, watermark: bool = True) -> DataFrame:
    """Decode a message stream into normalized events.

    A live topic delivers each (partition, offset) once, so by default no
    state is kept to look for repeats. Replays of stored topic dumps may list a
    message twice; with ``deduplicate=True`` the stream keeps the first copy of
    each (partition, offset), exactly. That state grows with the number of
    messages replayed, which a stored dump bounds.

    The de-duplication runs before the event-time watermark is declared, so it
    never treats a late event as droppable. ``watermark=True`` declares the
    15-minute watermark for operators downstream that finalise time windows;
    jobs that must keep every late row (the archive, running totals) either
    add nothing stateful after it or pass ``watermark=False``.
    """
    events = decode_values(messages)
    if deduplicate:
        events = events.dropDuplicates(list(MESSAGE_ID))
    if watermark:
        events = events.withWatermark("event_time", EVENT_WATERMARK)
    return events


def archive_events(events: DataFrame, archive_root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append a stream of normalized events to the archive, partitioned by date and kind.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``availableNow=True`` for a bounded run); the default is continuous micro-batches.
    """
    writer = (
        events.select(*NORMALIZED_EVENT_COLUMNS)
        .writeStream.format("parquet")
        .option("path", archive_root)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTITION_COLUMNS)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    spark = events.sparkSession
    before, newest = spark.conf.get(_LOG_INTERVAL), newest_log_entry(spark, archive_root)
    if newest is None or newest[1]:  # a log that was begun with another interval has to keep it
        spark.conf.set(_LOG_INTERVAL, "1")
    try:
        return writer.start()
    finally:
        spark.conf.set(_LOG_INTERVAL, before)


def ingest_messages(
    messages: DataFrame, archive_root: str, checkpoint: str, deduplicate: bool = False, **trigger
) -> StreamingQuery:
    """Streaming entry: decode topic messages and append them to the archive."""
    return archive_events(decode_stream(messages, deduplicate), archive_root, checkpoint, **trigger)


def jsonl_file_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stored JSON Lines files as a stream of normalized events, ``files_per_trigger`` files per step."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(path)
    return parse_lines(lines, "value").withWatermark("event_time", EVENT_WATERMARK)


def replay_jsonl(
    spark: SparkSession, path: str, archive_root: str, checkpoint: str, files_per_trigger: int = 1, **trigger
) -> StreamingQuery:
    """Feed stored JSON Lines files through the streaming path into the archive in bounded steps."""
    return archive_events(jsonl_file_stream(spark, path, files_per_trigger), archive_root, checkpoint, **trigger)


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archive as normalized events, reading only committed files.

    Partition values come back as written: ``event_type`` exactly as decoded and
    a NULL ``event_date`` or ``event_type`` as NULL.
    """
    df = spark.read.schema(NORMALIZED_EVENT_SCHEMA).parquet(archive_root)
    return df.select(*NORMALIZED_EVENT_COLUMNS)


def read_archive_range(spark: SparkSession, archive_root: str, from_date, to_date) -> DataFrame:
    """Archive rows whose ``event_date`` lies in ``[from_date, to_date]``.

    The predicate is on the partition column, so only those date partitions are listed and read.
    """
    d = F.col("event_date")
    return read_archive(spark, archive_root).where(
        (d >= F.lit(from_date).cast("date")) & (d <= F.lit(to_date).cast("date"))
    )


def archive_partition_counts(archive: DataFrame) -> DataFrame:
    """Rows per (event_date, event_type) partition of the archive."""
    return archive.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("rows"))
