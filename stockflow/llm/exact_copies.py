"""Find exact copies of texts with an extendible-hash index on shared files.

Texts are equal when they are the same but for the length and kind of white space.
Each has a 64-bit key, a hash. Only texts whose key occurs more than once can have
a copy; no other text leaves the place where it is read.

The index holds those keys in buckets. A directory finds a key's bucket by its first
bits. It starts with one bucket and doubles for as long as some bucket is overfull:
that one is split by the next bit, while all others stay as they are. A bucket so
covers a range of keys, and one task owns it and writes its file.

A hash may put different texts under one key. So texts are compared byte by byte,
and a key's different texts form a chain of entries. Copies are summed up before any
text moves, so a text that makes up a third of a table moves once from each task.
The few keys that hold a large share of all rows are looked up from memory
and the rest by a join, so no task gets all rows of a key.

Everything runs as Spark expressions; files lie in the shared work folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.session import load_table, new_work_dir

_LARGE_GROUPS = 10_000  # a group with more than this part of all rows is large, so there are no more than this many


def normalised(text: Column | str) -> Column:
    """The text with each run of white space as one space; empty for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def split_buckets(keys: DataFrame, bucket_bytes: int) -> DataFrame:
    """``keys`` (key, size) with the ``bucket`` of each: the first bits of its keys, as text.

    No bucket holds more than ``bucket_bytes``, unless it is down to about a sixteenth of an even share.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    deepest = (total // bucket_bytes).bit_length() + 4
    slot = F.shiftrightunsigned("key", 64 - deepest)
    directory = keys.groupBy(slot.alias("slot")).agg(F.sum("size").alias("size")).withColumn("depth", F.lit(0))
    bits = F.lpad(F.bin("slot"), deepest, "0")
    for depth in range(deepest if total > bucket_bytes else 0):
        # One more bit doubles the directory; buckets that hold together at fewer bits keep them.
        bucket = Window.partitionBy("depth", F.left(bits, F.col("depth")))
        overfull = (F.col("depth") == depth) & (F.sum("size").over(bucket) > bucket_bytes)
        directory = directory.withColumn("depth", F.col("depth") + overfull.cast("int"))
    directory = directory.select("slot", F.left(bits, F.col("depth")).alias("bucket"))
    return keys.withColumn("slot", slot).join(directory, "slot").drop("slot")


def write_index(
    docs: DataFrame, path: str, id_col: str, text_col: str, bucket_bytes: int, key: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Write the index of ``docs`` under ``path``; returns its rows and the chains of its buckets.

    Rows have a number, an id, the checksum of their text and, where their key repeats, their bucket.
    Chains have an entry for each different text of such a key: its first row and number of rows.
    """
    spark = docs.sparkSession
    stored = lambda df, name: (df.write.parquet(f"{path}/{name}"), spark.read.parquet(f"{path}/{name}"))[1]
    texts = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("text")).withColumn("key", key(F.col("text")).cast("long"))
    counted = texts.groupBy("key").agg(F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("size"))
    keys = stored(counted.where("rows > 1").select("key", "size"), "keys")
    buckets = stored(split_buckets(keys, bucket_bytes).select("key", "bucket"), "directory")
    numbered = texts.withColumns({"row": F.monotonically_increasing_id(), "text_sha256": F.sha2("text", 256)})
    moved = F.when(F.col("bucket").isNotNull(), F.col("text")).alias("text")
    rows = stored(numbered.join(buckets, "key", "left").select("row", "id", "key", "text_sha256", "bucket", moved), "rows")
    first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first")
    chains = rows.where("bucket is not null").groupBy("bucket", "key", "text").agg(first, F.count("*").alias("group_size"))
    entries = chains.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "first", "group_size")
    return rows.drop("text"), stored(entries.repartition("bucket").sortWithinPartitions("bucket", "key"), "buckets")


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 128 * 1024**2,
    key: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """For each row its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Of rows with equal texts, the one with the smallest id is kept. Every row counts by itself:
    of several with the same id one is kept, and a row without an id only where no
    row of its group has one. NULL counts as an empty text, and empty texts equal
    each other. Other columns are ignored; an empty table gives no rows.
    """
    rows, chains = write_index(docs, new_work_dir(docs.sparkSession, "copies"), id_col, text_col, bucket_bytes, key)
    alone = rows.where("bucket is null").withColumns({"first": F.struct(F.isnull("id").alias("no_id"), "id", "row"), "group_size": F.lit(1).cast("long")})
    large = F.col("group_size") > rows.count() / _LARGE_GROUPS
    text = ["bucket", "key", "text_sha256"]
    repeated = rows.where("bucket is not null").join(F.broadcast(chains.where(large)), text, "left")
    rest = repeated.where("first is null").drop("first", "group_size").join(chains.where(~large), text)
    columns = ["id", "row", "first", "group_size", "text_sha256"]
    found = alone.select(columns).union(repeated.where("first is not null").select(columns)).union(rest.select(columns))
    kept = (F.col("first.row") == F.col("row")).alias("kept")
    return found.select(F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size", kept, "text_sha256")


def copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_copies(load_table(spark, root, "documents"))


COPIES_OF_DOCUMENTS_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id,
  min(doc_id) OVER same AS keep_id,
  count(*) OVER same AS group_size,
  doc_id = min(doc_id) OVER same AS kept,
  text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
