"""Store token ids compactly, readable one document at a time.

Short documents compress badly alone, and compressing many together means
unpacking them all to read one. Here each document is a zstandard frame of its
own and all frames share one dictionary, trained on serialized id arrays, so
short ones compress well and any one can be read without its neighbours.

A store is a folder with two Parquet tables. ``dictionary`` holds the
dictionary and its hash. ``shards`` holds, in ascending document order, rows of
some megabytes: the frames in a row (``data``) with, for each document, its id,
token count and where its frame begins. Spark writes both, so a lost
executor leaves no half-written file and any storage that Spark knows will do.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.sampling import hash_chance
from stockflow.llm.tokens import encoder, tokenizer_json
from stockflow.session import load_table, new_work_dir, ship_package

LEVEL = 3
SHARD_BYTES = 4_000_000


def train_dictionary(docs: DataFrame, source: str, text_col: str, sample_rows: int, dictionary_bytes: int) -> bytes:
    """A dictionary for the id arrays of ``docs``, fitted on at most ``sample_rows`` documents.

    The sample is different texts, chosen by the smallest of their hashes. Where it
    is too small to train on, its id arrays themselves serve as dictionary.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.length("text") > 0)
    # Twice the share of different texts that is needed, then cut to size.
    different = texts.agg(F.approx_count_distinct("text")).first()[0]
    near = texts.withColumn("chance", hash_chance("text")).where(F.col("chance") < 2 * sample_rows / max(1, different))
    rows = near.distinct().orderBy("chance", "text").limit(sample_rows).collect()
    width = id_width(source)
    samples = [ids.astype(width).tobytes() for ids in encoder(source).documents(pa.array([r[0] for r in rows], pa.string()))]
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-dictionary_bytes:]


def id_width(source: str) -> str:
    """Two bytes an id where the vocabulary allows, else four."""
    return "<u2" if encoder(source).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    sample_rows: int = 1000,
    dictionary_bytes: int = 64_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the token ids of every document, each with the end id, to a new store at ``path``.

    NULL and empty texts hold the end id alone. Repeated rows and NULL ids
    (which come first) are stored like any other; other columns are ignored;
    an empty table gives an empty store.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = tokenizer_json(tokenizer)
    dictionary = train_dictionary(docs, source, text_col, sample_rows, dictionary_bytes)
    digest, width = hashlib.sha256(dictionary).hexdigest(), id_width(source)
    longs = T.ArrayType(T.LongType())
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)),
            T.StructField("token_counts", longs),
            T.StructField("frame_starts", longs),
            T.StructField("id_width", T.StringType()),
            T.StructField("dictionary_hash", T.StringType()),
            T.StructField("data", T.BinaryType()),
        ]
    )

    def shards(batches):
        part, start = TaskContext.get().partitionId(), 0
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
        ids, counts, frames, size = [], [], [], 0

        def shard():
            begins = [0, *accumulate(map(len, frames))][:-1]
            row = [part, start, sum(counts), ids, counts, begins, width, digest, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], schema.fieldNames())

        for batch in batches:
            types = [
                pa.int32(), pa.int64(), pa.int64(), pa.list_(batch.schema.types[0]), *[pa.list_(pa.int64())] * 2,
                pa.string(), pa.string(), pa.binary(),
            ]
            for doc, tokens in zip(batch[0].to_pylist(), encoder(source).documents(batch[1]), strict=True):
                ids.append(doc)
                counts.append(len(tokens))
                frames.append(compressor.compress(tokens.astype(width).tobytes()))
                size += len(frames[-1])
                if size >= SHARD_BYTES:
                    yield shard()
                    start += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield shard()

    ordered = docs.select(id_col, F.col(text_col).cast("string")).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(shards, schema).write.option("compression", "none").parquet(f"{path}/shards")
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").write.parquet(f"{path}/dictionary")


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def read_tokens(spark: SparkSession, path: str, only: list | None = None) -> DataFrame:
    """Documents of a store: doc_id, start, n_tokens and token_ids (little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before. ``only`` names a few
    document ids to read: other frames are skipped without being unpacked.
    """
    ship_package(spark)
    (digest, dictionary), = spark.read.parquet(f"{path}/dictionary").collect()
    dictionary = bytes(dictionary)
    shards = spark.read.parquet(f"{path}/shards")
    # One row per write task, so few enough for the driver at any size.
    totals = shards.groupBy("part").agg(F.sum("tokens")).orderBy("part").collect()
    before = dict(zip([t[0] for t in totals], accumulate([t[1] for t in totals], initial=0)))
    wanted = None if only is None else set(only)
    if only is not None:
        id_type = shards.schema["ids"].dataType
        shards = shards.where(F.arrays_overlap("ids", F.lit(list(only)).cast(id_type)))
    schema = T.StructType(
        [
            T.StructField("doc_id", shards.schema["ids"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("token_ids", T.BinaryType()),
        ]
    )

    def documents(batches):
        unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError(f"a shard was written with dictionary {row['dictionary_hash']}, not {digest}")
                data, ends = memoryview(row["data"]), [*row["frame_starts"][1:], len(row["data"])]
                start = before[row["part"]] + row["start"]
                starts = accumulate(row["token_counts"], initial=start)
                found = [
                    (doc, at, n, np.frombuffer(unpack(data[a:b]), row["id_width"]).astype("<u4").tobytes())
                    for doc, at, n, a, b in zip(row["ids"], starts, row["token_counts"], row["frame_starts"], ends)
                    if wanted is None or doc in wanted
                ]
                if found:
                    types = [batch.schema.field("ids").type.value_type, pa.int64(), pa.int64(), pa.binary()]
                    columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return shards.mapInArrow(documents, schema)


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to a store, read it back and return each one's place and checksum."""
    path = new_work_dir(spark, "token-store")
    write_tokens(load_table(spark, root, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
