"""Strong secrets against Python's regular expressions; all credentials are made up for the test and none was ever valid."""

from __future__ import annotations

import random
import re

from stockflow.llm import secrets

KINDS = {
    "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
PARTS = [
    "password", "TOKEN", "Api_Key", "secret", "=", ":", " ", "  ", '"', "'", "\n", "é", "𝄞", ".", "x", "AKIA", "AKIAAKIA",
    "B" * 12, "B" * 14, "0a" * 7, "0a" * 8, "f" * 16, "abcdefghijk", "abcdefghijkl", "-=/+",
]


def test_strong_secrets_equal_plain_matching(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(1500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["secrets"] if s["kind"] in KINDS] for r in secrets.find_secrets(frame).collect()}
    for doc, text in enumerate(texts):
        spans = [(m.start(), k, m.end()) for k, (p, part, least) in KINDS.items() for m in p.finditer(text) if len(m[part]) >= least]
        assert sorted(found[doc]) == sorted(spans), text
