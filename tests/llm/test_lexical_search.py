"""Ranked search against scoring every document; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string, n string"


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def scored(docs, queries, k):
    split = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    count, total = len(split), sum(sum(c.values()) for _, c in split)
    holding = Counter(t for _, c in split for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1)))
    out = []
    for item, text in queries:
        found = []
        for doc, tf in split:
            m = 75 + 25 * sum(tf.values()) * count // total
            score = sum(weight(t) * (1_000_000_000 * tf[t] // (1000 * tf[t] + 12 * m)) for t in terms(text))
            if score > 0:
                found.append((-score, doc is not None, doc or 0, doc))
        out += [(item, n + 1, f[3], -f[0]) for n, f in enumerate(sorted(found)[:k])]
    return out


def test_terms_are_runs_of_letters_digits_and_other_scripts():
    text = "It's ÉTÉ—x2 日本\x85\xa0a_b\x00c ᏸİ @[`{9"
    assert [t.decode() for t in lexical_search.terms_of(text.encode())] == terms(text)


@pytest.mark.parametrize("shard", [50_000, 40])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "_SHARD_DOCS", shard)
    rng = random.Random(6)
    words = ["the", "of", "Stock", "stock", "été", "日本", *[f"w{i}" for i in range(80)]]
    text = lambda most: " ".join(rng.choices(words, weights=[40, 20] + [3] * (len(words) - 2), k=rng.randint(1, most)))
    docs = [(i, text(60)) for i in range(400)] + [(900 + i, "w1 w2 stock stock") for i in range(60)]
    docs += [(1000, None), (1001, ""), (1002, "... !"), (None, "w1 w2 w3"), docs[5], docs[5], (1003, "w7 " * 5000)]
    queries = [(i, text(25)) for i in range(20)] + [(50, "w1 w2 w1"), (51, None), (52, "unheard"), (None, "w3 stock")]
    frame = spark.createDataFrame([(d, t, "x", "y", "z") for d, t in docs], SCHEMA).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = [tuple(r) for r in lexical_search.rank_documents(frame, asked, k=7).collect()]
    assert sorted(found, key=str) == sorted(scored(docs, queries, 7), key=str)


def test_bounds_hold_at_every_step():
    rng = np.random.default_rng(2)
    for seed in range(60):
        sizes = rng.integers(0, 6, 300)
        terms = np.concatenate([rng.choice(6, s, replace=False) for s in sizes])
        times, norms, weights = rng.integers(1, 4, len(terms)), rng.integers(75, 120, 300), rng.integers(0, 9, 6)
        shard = lexical_search.Shard(pa.array(range(300)), sizes, terms, times, norms, weights)
        query = {int(t): int(n) for t, n in zip(range(6), rng.integers(1, 3, 6))}
        scores = np.zeros(300, np.int64)
        gains = weights[terms] * (10**9 * times // (1000 * times + 12 * np.repeat(norms, sizes))) * np.array([*query.values()])[terms]
        np.add.at(scores, np.repeat(np.arange(300), sizes), gains)
        least = max(1, int(np.sort(scores)[-5]))
        at, found = shard.best(query, 5, 1, step=1 + seed % 7)
        assert at.tolist() == np.flatnonzero(scores >= least).tolist() and found.tolist() == scores[at].tolist()


def test_reading_stops_early_where_the_best_are_settled():
    n = 20_000
    shard = lexical_search.Shard(pa.array(range(n)), np.full(n, 2), np.tile([0, 1], n), np.ones(2 * n, np.int64), np.arange(n) * 50 + 75, np.array([9, 5]))
    shard.docs[5000:n] = shard.docs[n + 5000 :] = -(10**9)  # reading on would fail
    at, scores = shard.best({0: 1, 1: 2}, 3, 1)
    assert at.tolist() == [0, 1, 2] and scores[0] > scores[1] > scores[2]


def test_search_without_documents_or_queries(spark):
    docs, asked = spark.createDataFrame([(1, "a", "", "", "")], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0
