"""Token ids of whole texts, encoded word by word inside Spark tasks.

Running text repeats its words, so encoding each distinct word once is several
times faster than encoding every text. That is exact for tokenizers that drop
white space and never join a run of letters with what follows it; a probe
tells whether a tokenizer is of that kind, and any other encodes each text whole.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 1  # follows every document
_CACHED_WORDS = 500_000  # bounds the memory of one Python worker (about 70 MB)
_TEXT_BYTES = 8_000_000  # texts encoded at a time, for the same reason

_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
# A run of plain Latin letters, then ASCII signs and digits without an
# apostrophe, which could open a contraction with the letters after it.
_CHUNK = re.compile(f"([{_LETTERS}]+)([!-&(-@\\[-`{{-~]*)")
_PROBE = "It's  one\tPROBE, (x) of 12 words...\n\nétÉ Øß; ok!? ab##cd straße,"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, read once by the caller and sent along with the tasks.

    ``path`` is a tokenizers JSON file; by default the 49k word vocabulary in
    the folder that ``TOKENIZER_DIR`` names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts into unsigned 32-bit token ids, without special tokens."""

    def __init__(self, source: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(source)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {"": b""}
        self.images = str.maketrans({c: self._image(c) for c in _LETTERS})
        self.by_word = self._whole(_PROBE) == b"".join(self._chunk(c) for c in _PROBE.split())

    def _image(self, letter: str) -> str:
        """What the model sees of a letter after the tokenizer's own normalising."""
        text = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        steps = self.tokenizer.pre_tokenizer
        return "".join(part for part, _ in steps.pre_tokenize_str(text)) if steps else text

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space, from its cached words."""
        words = self.words
        found = _CHUNK.fullmatch(chunk)
        if not found:
            return self._whole(chunk)
        letters, signs = found.groups()
        ids = words.get(letters)
        if ids is None:
            tokens = self.model.tokenize(letters.translate(self.images))
            ids = words[letters] = np.array([t.id for t in tokens], "<u4").tobytes()
        if signs not in words:
            words[signs] = self._whole(signs)
        return ids + words[signs]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin (one entry more than texts); NULL has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            found = [self._whole(t) for t in texts.to_pylist()]
            return np.frombuffer(b"".join(found), "<u4"), _starts([len(x) // 4 for x in found])
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        if len(self.words) > _CACHED_WORDS:
            self.words = {"": b""}
        ids = [self._chunk(c) for c in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(sizes) - sizes
        values = np.frombuffer(b"".join(ids), "<u4")
        which = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        out = values[np.repeat(begins[which] - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = split.offsets.to_numpy()
        return out, ends[offsets - offsets[0]]

    def documents(self, texts: pa.Array):
        """Yield the ids of each text, followed by :data:`END_ID`."""
        start, sizes = 0, pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        room = np.cumsum(sizes, dtype=np.int64)
        while start < len(texts):
            before = room[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(room, before + _TEXT_BYTES, "right")))
            ids, at = self.encode(texts.slice(start, stop - start))
            for i in range(stop - start):
                yield np.append(ids[at[i] : at[i + 1]], np.uint32(END_ID))
            start = stop


def _starts(sizes: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])


_ENCODERS: dict[int, TextEncoder] = {}


def encoder(source: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks with its cached words."""
    key = hash(source)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(source)
    return _ENCODERS[key]
