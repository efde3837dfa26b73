"""SentencePiece encoding by Viterbi search that shares its work between words with a common beginning.

A text is cut into marked words: a word with the spaces before it, each written
as the mark. No piece reaches across a word's border (nor from letters to signs,
where the vocabulary has no such piece), so each distinct word is segmented once. Sorted, the words form a trie in depth-first order: a word takes
over the forward scores of the prefix it shares with the one before and goes on
from there. Unknown characters fall back to byte pieces, so decoding gives
back the exact text.
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import load_table, ship_package

MARK = "▁"
_LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha())
_CACHE_BYTES = 200_000_000  # for words and their ids in one Python worker
_ENTRY_BYTES = 250  # what a cached word takes beside its characters and ids
_LONGEST_CACHED = 40  # longer words, such as whole sentences without spaces, hardly come back
_CONTEXT, _CONTEXTS = 3, 100_000  # pieces are remembered for so many last characters, and so many of those
_SLICE_BYTES = 1_000_000  # of text or ids, encoded or decoded at a time
_UNKNOWN_PENALTY = 10.0  # an unknown character costs this much more than the dearest piece


def piece_model(path: str | None = None) -> bytes:
    """The model file's content, read once by the caller and sent along with the tasks.

    By default the 32k piece vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


class PieceCodec:
    """Splits texts into the pieces with the greatest sum of scores, and joins them again."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        special = lambda i: source.is_control(i) or source.is_unknown(i) or source.is_unused(i)
        names = {i: source.id_to_piece(i) for i in ids if not special(i)}
        self.bytes = {int(name[3:5], 16): i for i, name in names.items() if source.is_byte(i)}
        self.scores = {n: (source.get_score(i), i) for i, n in names.items() if not source.is_byte(i)}
        if len(self.bytes) != 256 or any(MARK in n.lstrip(MARK) for n in self.scores):
            raise ValueError("the model needs byte pieces, and marks only at the beginning of its pieces")
        # Every ending of a piece, with a score that never wins where it is no piece itself.
        self.endings = {name[i:]: (-math.inf, -1) for name in self.scores for i in range(len(name))} | self.scores
        self.unknown = min(score for score, _ in self.scores.values()) - _UNKNOWN_PENALTY
        self.split = self._borders()
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.near: dict[str, tuple[list[tuple[int, float, int]], bool]] = {}
        self.sizes = {i: len(name) for name, (_, i) in self.scores.items()}
        self.texts = [b""] * len(ids)
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        for name, (_, i) in self.scores.items():
            self.texts[i] = name.replace(MARK, " ").encode()

    def _borders(self) -> re.Pattern:
        """What one word is: as short as possible, so that words repeat, without cutting where a piece could lie."""
        pieces = "\n".join(self.scores)
        alone = "".join(c for c in "\n\r\t" if not any(c in n for n in self.scores))
        if re.search(f"[{_LETTERS}][^{_LETTERS}{MARK}\n]|[^{_LETTERS}{MARK}\n][{_LETTERS}]", pieces):
            kinds = [f"[^{MARK}{alone}]+"]
        else:
            kinds = [f"[{_LETTERS}]+", f"[^{_LETTERS}{MARK}{alone}]+"]
        return re.compile("|".join([*([f"[{alone}]"] if alone else []), *[f"{MARK}*{kind}" for kind in kinds], f"{MARK}+"]))

    def _ending(self, context: str) -> tuple[list[tuple[int, float, int]], bool]:
        """The pieces that ``context`` ends with, as size, score and id, and whether a longer one may reach beyond it."""
        found = []
        for size in range(1, len(context) + 1):
            score, piece = self.endings.get(context[-size:], (0.0, None))
            if piece is None:
                break
            if piece >= 0:
                found.append((size, score, piece))
        self.near[context] = found, piece is not None and len(context) == _CONTEXT
        return self.near[context]

    def segment(self, words: Iterable[str]):
        """Yield each word, in sorted order, with its ids; equal sums go to the longest last piece."""
        get, near, unknown, sizes = self.endings.get, self.near.get, self.unknown, self.sizes
        if len(self.near) > _CONTEXTS:
            self.near.clear()
        before, best, back = "", [0.0], [-1]
        for word in sorted(words):
            shared = 0
            for old, new in zip(before, word):
                if old != new:
                    break
                shared += 1
            del best[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # An unknown character stands for itself; a piece of one character is always better.
                top, last = best[end - 1] + unknown, -1
                context = word[max(0, end - _CONTEXT) : end]
                found, longer = near(context) or self._ending(context)
                for size, score, piece in found:
                    score += best[end - size]
                    if score >= top:
                        top, last = score, piece
                for start in range(end - _CONTEXT - 1, -1, -1) if longer else ():
                    way = get(word[start:end])
                    if way is None:
                        break  # no longer piece ends here either
                    score = best[start] + way[0]
                    if score >= top:
                        top, last = score, way[1]
                best.append(top)
                back.append(last)
            ids, end = [], len(word)
            while end:
                piece = back[end]
                if piece >= 0:
                    ids.append(piece)
                    end -= sizes[piece]
                else:
                    ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                    end -= 1
            ids.reverse()
            yield word, ids
            before = word

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; NULL and empty texts have none."""
        split = [self.split.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        known = self.known
        new = {word: struct.pack(f"<{len(ids)}I", *ids) for word, ids in self.segment(set().union(*split).difference(known))}
        known.update(new)
        found = [b"".join(map(known.__getitem__, words)) for words in split]
        for word, ids in new.items():
            if len(word) > _LONGEST_CACHED:
                del known[word]
            else:
                self.held += 2 * len(word) + len(ids) + _ENTRY_BYTES
        if self.held > _CACHE_BYTES:
            known.clear()
            self.held = 0
        return found

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        text = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_CODECS: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    key = hash(model)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def _slices(values: pa.Array, room: int):
    """``values`` in order, in parts that hold about ``room`` bytes each, so that one part's objects exist at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(values):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + room, "right")))
        yield values.slice(start, stop - start)
        start = stop


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """Piece ids of a text column, as binary little-endian unsigned 32-bit integers; none for NULL."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        found = [pa.array(_codec(model).encode(part.to_pylist()), pa.binary()) for part in _slices(texts, _SLICE_BYTES)]
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())

    return encode(text)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """The text of a column of piece ids. A mark character in the original comes back as a space."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        found = [pa.array([_codec(model).decode(i or b"") for i in part.to_pylist()], pa.string()) for part in _slices(ids, _SLICE_BYTES)]
        return pa.concat_arrays(found) if found else pa.array([], pa.string())

    return decode(ids)


def pieced_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: token count, checksum of the ids and of the text that came back."""
    ship_package(spark)
    model = piece_model()
    docs = load_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = docs.withColumn("ids", encode_pieces("text", model)).withColumn("decoded", decode_pieces("ids", model))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.col("text")).alias("exact"),
    )
