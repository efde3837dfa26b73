"""Merge the small files of the raw archive while readers, and the ingest, go on.

Which files make up the archive is settled by the log that Spark's file sink keeps in
``_spark_metadata``; every Spark reader of the archive goes by it. The ingest writes that
log so that each entry lists the whole archive (see ``archive.archive_events``). The newest
entry alone therefore decides what readers see, and swapping many files for few is one
atomic replacement of that entry:

1. The rows of small files are copied into large ones, which no reader sees yet.
2. The newest entry is replaced by one that lists the large files in place of the small.

A reader finds the old files or the new ones, whole either way. The ingest continues from the
newest entry, so it resumes from its checkpoint as if nothing had happened. Should it finish a
batch during step 2 from what it read before, its entry lists the small files again:
the merge is lost, the rows are not, and the next run merges them.

Replaced files stay on storage for readers that began before the swap. ``unused_files`` lists
them with their age, for a clean-up by the rules of the place.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.schema import NORMALIZED_EVENT_COLUMNS, NORMALIZED_EVENT_SCHEMA
from stockflow.session import materialize
from stockflow.streaming.archive import PARTITION_COLUMNS, log_folder, newest_log_entry

TARGET_FILE_SIZE = 128 * 1024**2
_FILES_AT_A_TIME = 10_000  # merged and swapped together
_MERGED = "merged-"


@dataclass
class Merge:
    """Files of one partition that become ``count`` new ones."""

    partition: str
    paths: list[str]
    count: int


def _folder(path: str) -> str:
    """The partition of a file: the two folders above it, escaped as in the log."""
    return "/".join(path.split("/")[-3:-1])


def plan_merges(files: list[dict], target_file_size: int) -> list[Merge]:
    """What to merge so that no partition holds more small files than its size calls for.

    Files that an earlier run merged are taken up again only to fill them with newer ones, or where
    all of their partition now fits into one file, so running twice changes nothing.
    """
    small: dict[str, list[dict]] = {}
    for file in files:
        if file["size"] < target_file_size:
            small.setdefault(_folder(file["path"]), []).append(file)
    merges = []
    for partition, found in small.items():
        count = max(1, -(-sum(f["size"] for f in found) // target_file_size))
        settled = all(f["path"].rsplit("/", 1)[-1].startswith(_MERGED) for f in found)
        if count < len(found) and (count == 1 or not settled):
            merges.append(Merge(partition, [f["path"] for f in found], count))
    return merges


def _rounds(merges: list[Merge]):
    """Merges in groups of a bounded number of files; a partition stays in one piece."""
    group, size = [], 0
    for merge in merges:
        if group and size + len(merge.paths) > _FILES_AT_A_TIME:
            yield group
            group, size = [], 0
        group.append(merge)
        size += len(merge.paths)
    if group:
        yield group


def _write_merged(spark: SparkSession, root: str, merges: list[Merge]) -> list[dict]:
    """Copy the rows of each merge into its new files; returns their log entries."""
    jvm, name = spark.sparkContext._jvm, uuid.uuid4().hex[:12]
    path_of = lambda uri: jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    paths = [path_of(p).toString() for merge in merges for p in merge.paths]
    rows = spark.read.schema(NORMALIZED_EVENT_SCHEMA).option("basePath", root).parquet(*paths)
    plan, total = [], 0
    for merge in merges:
        plan.append((merge.partition, total, merge.count))
        total += merge.count
    # A row's place in the old files decides its new file, so a repeated task writes the same rows.
    numbered = rows.select(*NORMALIZED_EVENT_COLUMNS, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_at"))
    folder = F.regexp_extract("_path", r"([^/]+/[^/]+)/[^/]+$", 1)
    targets = F.broadcast(spark.createDataFrame(plan, "_folder string, _first int, _count int"))  # at most one row for each old file
    placed = numbered.withColumn("_folder", folder).join(targets, "_folder", "left")
    first = F.coalesce("_first", F.raise_error(F.concat(F.lit("no merge was planned for "), "_path")))
    number = first + F.pmod(F.xxhash64("_path", "_at"), F.col("_count")).cast("int")
    staging = f"{root}/_{_MERGED}{name}"
    placed.repartitionById(total, number).select(*NORMALIZED_EVENT_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(staging)

    staged = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, entries = fs.listFiles(staged, True), []
    while found.hasNext():
        source = found.next().getPath()
        if source.getName().startswith("part-"):
            day, kind = source.getParent().getParent().getName(), source.getParent().getName()
            target = jvm.org.apache.hadoop.fs.Path(f"{root}/{day}/{kind}", f"{_MERGED}{name}-{source.getName()}")
            if not fs.rename(source, target):
                raise OSError(f"{source} could not be moved to {target}")
            status = fs.getFileStatus(target)
            entries.append(
                {
                    "path": status.getPath().toUri().toString(),
                    "size": status.getLen(),
                    "isDir": False,
                    "modificationTime": status.getModificationTime(),
                    "blockReplication": status.getReplication(),
                    "blockSize": status.getBlockSize(),
                    "action": "add",
                }
            )
    fs.delete(staged, True)
    return entries


def _replace_entry(spark: SparkSession, root: str, number: int, version: str, files: list[dict]) -> None:
    """Replace a log entry in one step, in the way that Spark writes it on this storage."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(log_folder(root))
    managers = getattr(jvm.org.apache.spark.sql.execution.streaming.checkpointing, "CheckpointFileManager$")
    manager = getattr(managers, "MODULE$").create(folder, spark.sparkContext._jsc.hadoopConfiguration())
    out = manager.createAtomic(jvm.org.apache.hadoop.fs.Path(folder, f"{number}.compact"), True)
    try:
        out.write("\n".join([version, *[json.dumps(f, separators=(",", ":")) for f in files]]).encode())
    except BaseException:
        out.cancel()
        raise
    out.close()


def merge_small_files(spark: SparkSession, archive_root: str, target_file_size: int = TARGET_FILE_SIZE) -> None:
    """Merge files below ``target_file_size`` in each partition of the archive, swapping some thousands at a time."""
    root = archive_root.rstrip("/")
    for merges in _rounds(plan_merges(_files(spark, root)[2], target_file_size)):
        merged = _write_merged(spark, root, merges)
        number, version, files = _files(spark, root)
        replaced = {path for merge in merges for path in merge.paths}
        if replaced <= {f["path"] for f in files}:
            _replace_entry(spark, root, number, version, [f for f in files if f["path"] not in replaced] + merged)


def _files(spark: SparkSession, root: str) -> tuple[int, str, list[dict]]:
    entry = newest_log_entry(spark, root)
    if entry is None:
        raise FileNotFoundError(f"no stream has written an archive at {root}")
    number, whole, text = entry
    if not whole:
        raise ValueError(f"entry {number} of the log at {root} doesn't list the whole archive; merge after one that does")
    version, *lines = text.splitlines()
    return number, version, [json.loads(line) for line in lines]


def _partitions(spark: SparkSession, root: str, files: str) -> DataFrame:
    """Rows and number of files of each partition, as readers see them now."""
    rows = spark.read.schema(NORMALIZED_EVENT_SCHEMA).parquet(root)
    each = rows.groupBy(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("path")).agg(F.count("*").alias("rows"))
    return materialize(each.groupBy(*PARTITION_COLUMNS).agg(F.sum("rows").alias("rows"), F.count("*").alias(files)))


def compact_archive(spark: SparkSession, archive_root: str, target_file_size: int = TARGET_FILE_SIZE) -> DataFrame:
    """Merge the archive's small files; returns each partition's rows and its number of files before and after.

    A partition that is smaller than ``target_file_size`` ends with one file. Rows stay as they are, repeated
    ones included. An ingest that goes on meanwhile may add rows and files of its own; ``rows`` counts them.
    """
    before = _partitions(spark, archive_root, "files_before")
    merge_small_files(spark, archive_root, target_file_size)
    after = _partitions(spark, archive_root, "files_after")
    same = [before[c].eqNullSafe(after[c]) for c in PARTITION_COLUMNS]
    joined = after.join(before, same, "left")
    return joined.select(*[after[c] for c in PARTITION_COLUMNS], after["rows"], F.coalesce("files_before", F.lit(0)).cast("long").alias("files_before"), "files_after")


def unused_files(spark: SparkSession, archive_root: str) -> DataFrame:
    """Data files under the archive that its log doesn't list: path, size and modification time.

    They were replaced by a merge, or belong to a batch of the ingest that isn't finished yet or failed; so only
    old ones are safe to remove.
    """
    root = archive_root.rstrip("/")
    listed = spark.createDataFrame([(unquote(f["path"].rsplit("/", 1)[-1]),) for f in _files(spark, root)[2]], "name string")
    # Below the partition folders Spark lists all files; only at the root does it go by the log.
    present = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    found = present.load(f"{root}/event_date=*").select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
    return found.withColumn("name", F.regexp_extract("path", r"([^/]+)$", 1)).join(listed, "name", "left_anti").drop("name")
