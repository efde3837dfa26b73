"""Exact copies against plain Python; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from stockflow.llm import exact_copies

SCHEMA = "doc_id long, text string, row string, bucket string, `key` string, id string"


def plainly(rows):
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    out = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(doc, ids[0], len(ids), n == 0, digest) for n, doc in enumerate(ids)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\x0bb", "a\x85b", "A b", " a b", "word " * 40_000]
    texts += [" ".join(rng.choices(["stock", "order", "été", "日本"], k=rng.randint(1, 4))) for _ in range(500)]
    texts += ["a hot text"] * 300
    rows = [(i, t, "r", "b", "k", "i") for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4], rows[20], (None, "a b", *"rbki"), (None, "nowhere else", *"rbki"), (None, None, *"rbki")] * 2


@pytest.mark.parametrize("key", [F.xxhash64, lambda text: F.length(text) % 3 - 1])
@pytest.mark.parametrize("bucket_bytes", [64, 1 << 27])
def test_copies_equal_a_plain_version(spark, rows, key, bucket_bytes):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = exact_copies.exact_copies(docs, bucket_bytes=bucket_bytes, key=key)
    assert sorted(map(tuple, found.collect()), key=str) == plainly(rows)
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_only_overfull_buckets_are_split(spark):
    sizes = {0b0001: 5, 0b0010: 5, 0b0011: 5, 0b0100: 4, 0b1000: 3, 0b1111: 3}
    keys = spark.createDataFrame([((k << 60) - (k >> 3 << 64), s) for k, s in sizes.items()], "key long, size int")
    found = {(r["key"] >> 60) & 15: r["bucket"] for r in exact_copies.split_buckets(keys, 9).collect()}
    assert found == {0b0001: "000", 0b0010: "0010", 0b0011: "0011", 0b0100: "01", 0b1000: "1", 0b1111: "1"}


def test_documents_equal_the_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf01}/documents.parquet'")
    want = con.execute(exact_copies.COPIES_OF_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, exact_copies.copies_of_documents(spark, sf01).collect())) == sorted(want)
