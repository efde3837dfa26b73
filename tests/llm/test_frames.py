"""Fill-in-the-middle texts against a plain Python version; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from stockflow.llm import frames
from stockflow.session import new_work_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, form string, output string, units int, n string"


def plainly(doc, text):
    units, digest = UNIT.findall(text or ""), hashlib.sha256(f"42:{doc}".encode()).hexdigest()
    a, b, moved, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or moved % 100 >= 50:
        return len(units), "plain", None, None, text or ""
    spm = order % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_middles_equal_a_plain_version_and_come_back(spark):
    rng = random.Random(1)
    signs = ["a", "é", "日", "𝄞", " ", "  ", "\n", "\t\x0b", "\x85", "\xa0", "<", ">", "P", "S", "M", "<S", "word", "\x00"]
    texts = [None, "", " ", "\n \n", "x", " x ", "one <P> mark", "日" * 50_000, "w " * 20_000]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(i - 3, t, "x", "y", 1, "z") for i, t in enumerate(texts)]
    rows += [rows[20], (None, "a b c d e f g", None, None, None, None), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for size in (1, 3, 4096):
        path = new_work_dir(spark, "test-frames")
        frames.write_frames(docs, path, units_per_frame=size)
        found = frames.fill_in_middle(spark, path).withColumn("back", frames.restored("output", "form"))
        names = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "back")
        got = [tuple(r[c] for c in names) for r in found.collect()]
        want = []
        for doc, text, *_ in rows:
            plain = plainly(doc, text)
            want.append((doc, *plain, hashlib.sha256(plain[-1].encode()).hexdigest(), text or ""))
        assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_only_frames_with_a_cut_are_searched():
    import zstandard

    parts = ["one two", " three four", " five"]
    packed, opened = [zstandard.compress(p.encode()) for p in parts], []
    ends = [len(b"".join(packed[: i + 1])) for i in range(3)]

    def unpack(data):
        opened.append(len(data))
        return zstandard.decompress(data)

    text = frames.FramedText(unpack, [2, 4, 5], [7, 18, 23], ends, b"".join(packed))
    assert text.place(3) == (1, 6, 13) and opened == [len(packed[1])]
    assert b"".join(text.between(text.place(3), text.place(5))) == b" four five"


def test_an_empty_store(spark):
    path = new_work_dir(spark, "test-frames")
    frames.write_frames(spark.createDataFrame([], SCHEMA), path)
    assert frames.fill_in_middle(spark, path).count() == 0
