"""Fill-in-the-middle training texts, made from a store of seekable compressed frames.

A text is cut into units (a word with the white space before it). It is stored as
independent zstandard frames of some thousand units each, with running counts of
units and characters. To move a passage of a text, only the frames in which a cut
falls are searched for the place; all others are streamed through unopened for
units, in the order of the result.

The three parts are marked so that a model learns to write the middle from
what surrounds it: ``<P>`` before the prefix, ``<S>`` before the suffix and ``<M>``
before the middle. A text that holds a mark itself stays plain, so the
original can always be put together again.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.session import load_table, new_work_dir, ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"  # the order of the parts: prefix, suffix, middle or suffix, prefix, middle
LEVEL = 3
_BATCH_BYTES = 8_000_000  # of finished rows that a task holds at a time

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def unit_ends(data: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text ends, in bytes; white space at the end is a unit of its own."""
    space = _SPACE[np.frombuffer(data, np.uint8)]
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def _in_batches(rows, names: list[str], types: list[pa.DataType]):
    """Arrow batches of about ``_BATCH_BYTES`` from pairs of a row and its size."""
    held, size = [], 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    for row, weight in rows:
        held.append(row)
        size += weight
        if size >= _BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def write_frames(docs: DataFrame, path: str, units_per_frame: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Store every text of ``docs`` as compressed frames in a new folder ``path``.

    Each row becomes a row of its own, also repeated ones and those without an
    id; a NULL text counts as empty and has no frames. Other columns are
    ignored. An empty table gives an empty store.
    """
    ship_package(docs.sparkSession)
    counts = T.ArrayType(T.LongType())
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("marked", T.BooleanType()),
            T.StructField("units", counts),
            T.StructField("characters", counts),
            T.StructField("frame_ends", counts),
            T.StructField("frames", T.BinaryType()),
        ]
    )
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def frames(batches):
        compress = zstandard.ZstdCompressor(level=LEVEL).compress

        def stored(batch):
            for doc, text in zip(batch[0], batch[1], strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                ends = unit_ends(data)
                last = [*range(units_per_frame, len(ends), units_per_frame), len(ends)] if len(ends) else []
                cuts = [0, *[int(ends[n - 1]) for n in last]]
                parts = [data[a:b] for a, b in zip(cuts, cuts[1:])]
                packed = [compress(part) for part in parts]
                counts = [last, [*accumulate(map(_characters, parts))], [*accumulate(map(len, packed))]]
                yield (doc.as_py(), any(m in data for m in marks), *counts, b"".join(packed)), sum(map(len, packed)) + 200

        longs = pa.list_(pa.int64())
        for batch in batches:
            types = [batch.schema.types[0], pa.bool_(), longs, longs, longs, pa.binary()]
            yield from _in_batches(stored(batch), schema.fieldNames(), types)

    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    texts.mapInArrow(frames, schema).write.option("compression", "none").parquet(path)


class FramedText:
    """One stored text, opened a frame at a time."""

    def __init__(self, unpack, units: list[int], characters: list[int], ends: list[int], frames: bytes):
        self.unpack, self.units, self.characters, self.ends = unpack, units, characters, ends
        self.frames = memoryview(frames)

    def frame(self, i: int) -> bytes:
        return self.unpack(self.frames[self.ends[i - 1] if i else 0 : self.ends[i]])

    def place(self, unit: int) -> tuple[int, int, int]:
        """Where the first ``unit`` units end: frame, byte in it and characters before."""
        if not unit:
            return 0, 0, 0
        i = bisect_left(self.units, unit)
        data = self.frame(i)
        at = int(unit_ends(data)[unit - (self.units[i - 1] if i else 0) - 1])
        return i, at, (self.characters[i - 1] if i else 0) + _characters(data[:at])

    def between(self, start: tuple[int, int, int], stop: tuple[int, int, int] | None = None):
        """The text from one place to another, or to its end, frame by frame."""
        last = stop[0] if stop else len(self.ends) - 1
        for i in range(start[0], last + 1):
            data = self.frame(i)
            yield data[start[1] if i == start[0] else 0 : stop[1] if stop and i == last else len(data)]


def _choices(seed: int, doc_id) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(spark: SparkSession, path: str, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """The texts of a store, ``share`` percent of them with their middle moved to the end.

    Of those, ``suffix_first`` percent begin with the suffix and the others with
    the prefix. Both cuts and the form are drawn from ``seed`` and the document's
    id, so equal ids (and all missing ones) draw alike. Returns doc_id, n (units),
    form, prefix_chars and middle_chars (NULL where the text stays plain),
    output and output_sha256.
    """
    ship_package(spark)
    store = spark.read.parquet(path)
    kinds = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    schema = T.StructType([store.schema["doc_id"], *T.StructType.fromDDL(kinds).fields])

    def transformed(batches):
        unpack = zstandard.ZstdDecompressor().decompress

        def rows(batch):
            for doc, marked, *rest in zip(*batch.columns, strict=True):
                text, doc = FramedText(unpack, *[value.as_py() for value in rest]), doc.as_py()
                n = text.units[-1] if text.units else 0
                a, b, moved, order = _choices(seed, doc)
                start = (0, 0, 0)
                if not n or marked.as_py() or moved % 100 >= share:
                    form, counts, parts = PLAIN, (None, None), [text.between(start)]
                else:
                    first, second = (text.place(unit) for unit in sorted((a % (n + 1), b % (n + 1))))
                    form, counts = SPM if order % 100 < suffix_first else PSM, (first[2], second[2] - first[2])
                    prefix = [[PREFIX.encode()], text.between(start, first)]
                    suffix = [[SUFFIX.encode()], text.between(second)]
                    parts = suffix + prefix if form == SPM else prefix + suffix
                    parts += [[MIDDLE.encode()], text.between(first, second)]
                digest, output = hashlib.sha256(), []
                for data in chain.from_iterable(parts):
                    digest.update(data)
                    output.append(data)
                output = b"".join(output)
                yield (doc, n, form, *counts, output, digest.hexdigest()), len(output) + 200

        for batch in batches:
            types = [batch.schema.types[0], pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield from _in_batches(rows(batch), schema.fieldNames(), types)

    return store.select("doc_id", "marked", "units", "characters", "frame_ends", "frames").mapInArrow(transformed, schema)


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text of an output of :func:`fill_in_middle`, from it and its form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = lambda text, mark, n: F.split_part(text, F.lit(mark), F.lit(n))
    around, middle = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    psm = F.concat(part(part(around, SUFFIX, 1), PREFIX, 2), middle, part(around, SUFFIX, 2))
    spm = F.concat(part(around, PREFIX, 2), middle, part(part(around, PREFIX, 1), SUFFIX, 2))
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form, cuts and checksums of the text made from it and of the original put together again."""
    path = new_work_dir(spark, "frames")
    write_frames(load_table(spark, root, "documents"), path)
    found = fill_in_middle(spark, path)
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return found.select(*columns, F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
