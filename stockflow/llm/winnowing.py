"""Document fingerprints by winnowing: a small, position-true choice of a text's k-gram hashes.

Every run of ``gram`` characters is hashed with a rolling hash, and from each
window of ``window`` neighbouring hashes the smallest is kept, the rightmost one
of equals. Any passage of at least ``gram + window - 1`` characters that two
texts share therefore leaves a common print in both, wherever it stands, and
its position is kept with it. Texts of that kind can be found, and texts
compared, by their prints alone.

A text too short to hold two such passages keeps every one of its hashes, and
those of shorter runs at every position too, in keeping with its length. So it
shares prints with any text that has half of it, whichever half that is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.session import ship_package

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POSITION_BITS = 20  # the other 44 bits of a word hold the hash
_CHARS_AT_A_TIME = 1 << _POSITION_BITS - 1


class _Powers:
    """Powers of the base and of its inverse, as far as any text has needed them."""

    base = inverse = np.ones(0, np.uint64)

    @classmethod
    def get(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.base) < size:
            cls.base, cls.inverse = (np.cumprod(np.full(size, x)) for x in (_BASE, _INVERSE))
        return cls.base[:size], cls.inverse[:size]


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every run of ``gram`` code points, from running sums modulo 2**64."""
    base, inverse = _Powers.get(len(codes))
    sums = np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * inverse)
    hashes = sums[gram - 1 :].copy()
    hashes[1:] -= sums[:-gram]
    # Scaling by a power of the base makes equal runs equal wherever they stand.
    hashes *= base[: len(hashes)]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes >> np.uint64(_POSITION_BITS)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each window, the rightmost of equals, once each and ascending."""
    # With the position below the hash, counted from the right, one minimum settles both.
    last = np.uint64((1 << _POSITION_BITS) - 1)
    least = (hashes << np.uint64(_POSITION_BITS)) | (last - np.arange(len(hashes), dtype=np.uint64))
    covered, window = 1, min(window, len(hashes))
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[step:], least[:-step])
        covered += step
    at = (last - (least & last)).astype(np.int64)
    return at[np.flatnonzero(np.diff(at, prepend=-1))]


def winnow(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (44 bits each) and positions of the prints of ``text``; a shorter text than ``gram`` is one print."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    hashes, positions = [], []
    for start in range(0, max(1, len(codes) - gram - window + 2), _CHARS_AT_A_TIME):
        # Parts overlap so far that every window lies whole in one of them.
        part = codes[start : start + _CHARS_AT_A_TIME + gram + window - 2]
        own = gram_hashes(part, min(gram, len(part)))
        at = window_minima(own, window)
        if positions:
            at = at[at + start > positions[-1][-1]]
        hashes.append(own[at])
        positions.append(at + start)
        if not len(at):
            hashes.pop(), positions.pop()
    return np.concatenate(hashes).view(np.int64), np.concatenate(positions)


def prints_of(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the prints of ``text``: its winnowed ones, or all of them where it is short."""
    if len(text) >= 2 * (gram + window - 1) or not text:
        return winnow(text, gram, window)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    # The greatest power of two that fits into half of the text, and the one below for texts that lost a half.
    fitting = 1 << max(1, min(gram, len(text) // 2)).bit_length() - 1
    sizes = {fitting, max(1, fitting // 2), *([gram] if len(text) >= gram else [])}
    found = [gram_hashes(codes, size) for size in sorted(sizes)]
    return np.concatenate(found).view(np.int64), np.concatenate([np.arange(len(f)) for f in found])


def fingerprint(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A short name for the prints of a text: the SHA-256 of their hashes and positions in order."""
    return hashlib.sha256(hashes.tobytes() + positions.astype(np.int64).tobytes()).hexdigest()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all distinct hashes of two texts, 0 to 1; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    together = np.sort(np.concatenate([a, b]))
    shared = int(np.count_nonzero(together[1:] == together[:-1]))
    return shared / (len(together) - shared) if len(together) else 1.0


def add_prints(df: DataFrame, prints: dict[str, str], gram: int = 30, window: int = 71) -> DataFrame:
    """``df`` with a column of prints for each text column named in ``prints`` (new name: text column).

    A column of prints is a struct of two arrays, hashes and positions (in
    code points). Equal texts have equal prints; NULL and empty texts have
    none. With the defaults, shared passages of 100 characters always leave a
    common print, and with 8 and 16 those of 23, at the price of more prints and
    more chance matches. Other columns stay as they are, whatever their names; a
    column that has a new one's name is replaced. An empty table stays empty.
    """
    ship_package(df.sparkSession)
    kind = T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in ("hashes", "positions")])

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        found = [prints_of(t.as_py() or "", gram, window) for t in texts]
        starts = pa.array(np.concatenate([[0], np.cumsum([len(h) for h, _ in found], dtype=np.int64)]), pa.int32())
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1)]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(starts, pa.array(c)) for c in columns], ["hashes", "positions"])

    return df.withColumns({name: find(F.col(text).cast("string")) for name, text in prints.items()})


def compare_texts(df: DataFrame, name: str, text: str, others: list[str], gram: int = 30, window: int = 71) -> DataFrame:
    """``df`` with a column ``name`` that compares the column ``text`` with each of ``others`` by their prints.

    It is a struct of ``fingerprint``, a string that equal texts share, and
    ``others``, an array of structs of ``fingerprint`` and ``likeness`` (0 to 1) in
    the order given. Prints are made, compared and dropped text by text, so
    long texts cost no more memory than their own. Odd rows are treated as in
    :func:`add_prints`.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("fingerprint string, others array<struct<fingerprint: string, likeness: double>>")
    def compare(*texts: pa.Array) -> pa.Array:
        own, names, near = [], [], []
        for i in range(len(texts[0])):
            mine, *rest = (prints_of(column[i].as_py() or "", gram, window) for column in texts)
            own.append(fingerprint(*mine))
            names += [fingerprint(*other) for other in rest]
            near += [likeness(mine[0], other[0]) for other in rest]
        starts = pa.array(range(0, len(names) + 1, len(others)), pa.int32())
        pairs = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(near, pa.float64())], ["fingerprint", "likeness"])
        return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.ListArray.from_arrays(starts, pairs)], ["fingerprint", "others"])

    return df.withColumn(name, compare(*[F.col(c).cast("string") for c in (text, *others)]))
