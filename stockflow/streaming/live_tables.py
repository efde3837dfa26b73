"""Result tables that a stream keeps current, rewriting only the parts that change.

A table's rows are dealt over a fixed number of buckets by a hash of their key:

* ``<root>/data/v=<batch>/bucket=<n>`` holds a bucket as some batch left it.
* ``<root>/v=<batch>`` lists, for each bucket, the batch whose data is current. It is written
  last, and readers go by the newest one that was finished, so they see all of a batch or nothing.

A micro-batch brings the groups that changed. Only their buckets are read, merged and written;
the list takes over all others from the version before. Replaying a batch after a failure
rewrites its version from the same one before it, so nothing is lost or counted twice.

Buckets that this run wrote are removed once the two newest versions are without them. Those of an
earlier run stay, as a run only removes what it made itself.

Keys may be NULL and match null-safely. A table belongs to one query checkpoint: batch ids restart
at 0 with a new checkpoint, so a new checkpoint needs a new table root.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 32
_SUCCESS = "_SUCCESS"
_LIST = "bucket int, batch long, buckets int, schema string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the versions under ``root`` that finished writing, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _SUCCESS)):
            out.append(int(name[2:]))
    return sorted(out)


def current_buckets(spark: SparkSession, root: str, version: int) -> tuple[dict[int, int], int, StructType]:
    """For each bucket with data the batch that wrote it; the number of buckets; and the table's schema."""
    rows = spark.read.schema(_LIST).parquet(f"{root}/v={version}").collect()  # a row for each bucket
    return {r["bucket"]: r["batch"] for r in rows if r["bucket"] is not None}, rows[0]["buckets"], StructType.fromJson(json.loads(rows[0]["schema"]))


def _read(spark: SparkSession, root: str, buckets: dict[int, int], schema: StructType) -> DataFrame:
    if not buckets:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/data/v={batch}/bucket={bucket}" for bucket, batch in buckets.items()])


def read_live_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a live result table."""
    root = root.rstrip("/")
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    buckets, _, schema = current_buckets(spark, root, versions[-1])
    return _read(spark, root, buckets, schema)


def merge_changes(previous: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``previous`` with every group in ``changes`` replaced (or added), matched null-safely."""
    same = reduce(Column.__and__, [F.col(f"p.{k}").eqNullSafe(F.col(f"c.{k}")) for k in key])
    kept = previous.alias("p").join(changes.alias("c"), same, "left_anti")
    return kept.select(*changes.columns).unionByName(changes)


def bucketed_upsert(
    root: str,
    key: list[str],
    columns: list[str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    keep: Column | None = None,
    buckets: int = BUCKETS,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch's changed groups into the table at ``root``.

    ``prepare`` turns the batch (changed aggregate rows) into result rows. A changed group for
    which ``keep`` isn't true leaves the table. ``buckets`` counts for a new table; an existing one keeps its own.
    """
    root = root.rstrip("/")
    made: set[tuple[int, int]] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = (prepare(batch) if prepare else batch).select(*columns)
        before = [v for v in committed_versions(spark, root) if v < batch_id]
        current, count, schema = current_buckets(spark, root, before[-1]) if before else ({}, buckets, changes.schema)
        bucket = F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")
        changes = changes.withColumn("bucket", bucket).persist()
        try:
            touched = {r["bucket"] for r in changes.select("bucket").distinct().collect()}
            old = _read(spark, root, {b: v for b, v in current.items() if b in touched}, schema).withColumn("bucket", bucket)
            merged = merge_changes(old, changes, key)
            merged = merged if keep is None else merged.where(keep)
            target = f"{root}/data/v={batch_id}"
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        finally:
            changes.unpersist()
        fs, folder, jvm = _fs(spark, target)
        written = {int(s.getPath().getName()[7:]) for s in fs.listStatus(folder) if s.getPath().getName().startswith("bucket=")}
        after = {b: v for b, v in current.items() if b not in touched} | dict.fromkeys(written, batch_id)
        listed = [(b, v, count, schema.json()) for b, v in after.items()] or [(None, None, count, schema.json())]
        spark.createDataFrame(listed, _LIST).coalesce(1).write.mode("overwrite").parquet(f"{root}/v={batch_id}")
        made.update((batch_id, b) for b in written)
        for version, old_bucket in [m for m in made if m not in {(v, b) for b, v in (*after.items(), *current.items())}]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{root}/data/v={version}/bucket={old_bucket}"), True)
            made.discard((version, old_bucket))

    return write
