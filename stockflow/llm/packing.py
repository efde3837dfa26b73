"""Pack whole documents into training sequences of equal length and even cost.

Attention makes a long document dearer than several short ones of the same
total length, so sequences that hold equally many tokens still take unequal
time, and the slowest one holds up a training step. Documents are therefore
placed in descending order, each into the sequence that costs least so far
among those with room for it.

Documents are packed where they are read, a bounded group at a time, so no
token crosses the network. Groups end exactly on a full sequence: a document on
the border is cut and goes on in the next group. What remains at the end of a
task fills sequences of power-of-two lengths, so no sequence holds padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.tokens import encoder, tokenizer_json
from stockflow.session import load_table, ship_package


def room_for(tokens: int, capacity: int) -> np.ndarray:
    """Lengths of the sequences that ``tokens`` fill exactly: full ones, then powers of two."""
    full, rest = divmod(tokens, capacity)
    powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return np.array([capacity] * full + powers, np.int64)


def balance(lengths: list[int], capacity: int, model_width: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``lengths`` tokens; returns (document, start, length, sequence, offset) pieces.

    A document of n tokens costs n * (1 + n / (6 * model_width)): the linear
    layers, then attention. Ties go to the earlier document and sequence. A
    document that no sequence has room for is cut over the cheapest ones.
    """
    room = room_for(sum(lengths), capacity)
    left, cost = room.copy(), np.zeros(len(room))
    price = lambda n: n * (1 + n / (6 * model_width))
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start, rest = 0, lengths[doc]
        while rest:
            fits = left >= min(rest, capacity)
            if not fits.any():
                fits = left > 0
            at = int(np.where(fits, cost, np.inf).argmin())
            size = min(rest, int(left[at]))
            pieces.append((doc, start, size, at, int(room[at] - left[at])))
            left[at] -= size
            cost[at] += price(size)
            start, rest = start + size, rest - size
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    model_width: int = 2048,
    group_sequences: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token sequences of ``docs``: one row per piece of a document.

    Returns the id column, start (the document's tokens before the piece),
    length, token_ids (binary, little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (where the piece begins in its sequence). Pieces
    fill each sequence without gaps. Every document ends with the end id, so
    NULL and empty texts are one token long. Repeated rows and rows with a NULL
    id are packed like any other; other columns are ignored; an empty table
    gives no rows. ``tokenizer`` is the path of a tokenizers file.
    """
    ship_package(docs.sparkSession)
    source = tokenizer_json(tokenizer)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length")]
        + [T.StructField("token_ids", T.BinaryType())]
        + [T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset")]
    )

    def pack(batches):
        sequence = TaskContext.get().partitionId() << 32
        most, held, total = capacity * group_sequences, [], 0

        def flush():
            nonlocal sequence, held, total
            pieces = balance([len(h[2]) for h in held], capacity, model_width)
            rows = [
                (held[d][0], held[d][1] + a, n, held[d][2][a : a + n].tobytes(), held[d][3], sequence + s, at)
                for d, a, n, s, at in pieces
            ]
            sequence += len(room_for(total, capacity))
            held, total = [], 0
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, schema.fieldNames())

        for batch in batches:
            types = [batch.schema.types[0], *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            for doc, ids in zip(batch[0].to_pylist(), encoder(source).documents(batch[1]), strict=True):
                start = 0
                while total + len(ids) - start >= most:
                    stop = start + most - total
                    held.append((doc, start, ids[start:stop], len(ids)))
                    total = most
                    yield flush()
                    start = stop
                if start < len(ids):
                    held.append((doc, start, ids[start:], len(ids)))
                    total += len(ids) - start
        if held:
            yield flush()

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of 2048 tokens over all documents, with a checksum of each piece's ids."""
    packed = pack_documents(load_table(spark, root, "documents"))
    return packed.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed("token_ids", "ids_crc32")
