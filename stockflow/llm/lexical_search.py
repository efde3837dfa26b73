"""Ranked search by words: the best documents for each query, by reading impact-sorted lists from the top.

A document's score is the sum of what each of the query's terms adds to it, its
impact: more for a rare term, for one that the document repeats, and for a short
document. Documents are kept in shards, and in a shard each term has a list of
documents with the greatest impact first. A search reads the lists of its terms
side by side, in steps, and never looks a document up (the "no random access"
method). What it has read of a document is a lower bound of its score. Adding, for
every list in which it hasn't appeared, the impact where reading stands gives an
upper bound. Reading ends once no other document can reach the best ones and the
bounds of all that can have met, so ranks, ties and scores are exact.

Queries are a stated set: they go to every shard, in blocks of bounded size. A task
takes the scores that a query must beat from one of its shards to the next,
so that later ones are often left after their first entries.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.session import load_table, new_work_dir, ship_package

_QUERY_BYTES = 4_000_000  # of query texts that are searched for at a time
_SHARD_POSTINGS, _SHARD_DOCS = 2_000_000, 50_000
_TEXT_BYTES = 4_000_000  # of texts that a task splits into terms at a time
_FIRST_STEP = 256  # entries read from each list before the bounds are first compared
_CHECKED = 8_000_000  # lists times documents whose bounds are worked out in full

# Letters in lower case, digits and all bytes of other scripts stay; the rest separates terms.
_TERM_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of letters, digits and characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split()


def index_terms(docs: DataFrame, vocabulary: list[bytes], path: str, id_col: str, text_col: str) -> None:
    """Store a row for each document with at least one term: its number of terms and how often it has each of ``vocabulary``."""
    numbers = {term: i for i, term in enumerate(vocabulary)}
    ints = T.ArrayType(T.IntegerType())
    kinds = [T.StructField("n", T.LongType()), T.StructField("terms", ints), T.StructField("times", ints)]
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *kinds])

    def index(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        split = [terms_of(t.as_buffer().to_pybytes()) if t.is_valid else [] for t in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        get = numbers.get
        known = [[i for i in map(get, terms) if i is not None] for terms in split]
        rows = np.repeat(np.arange(len(split)), [len(k) for k in known])
        terms = np.fromiter((i for k in known for i in k), np.int64, len(rows))
        both, times = np.unique(rows * len(numbers) + terms, return_counts=True)
        counts = np.bincount(both // max(1, len(numbers)), minlength=len(split))
        starts = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(v, pa.int32())) for v in (both % max(1, len(numbers)), times)]
        return pa.RecordBatch.from_arrays([ids, pa.array(lengths), *lists], schema.fieldNames()).filter(pa.array(lengths > 0))

    def each(batches):
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch[1]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(ends):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + _TEXT_BYTES, "right")))
                yield index(batch[0].slice(start, stop - start), batch[1].slice(start, stop - start))
                start = stop

    docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(each, schema).write.parquet(path)


class Shard:
    """Some documents with an impact-sorted list for each term."""

    def __init__(self, ids: pa.Array, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, norms: np.ndarray, weights: np.ndarray):
        self.ids = ids
        docs = np.repeat(np.arange(len(sizes)), sizes)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norms[docs]))
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def best(self, query: dict[int, int], k: int, least: int, step: int = _FIRST_STEP) -> tuple[np.ndarray, np.ndarray]:
        """Documents (by place) that may be among the ``k`` best, ties included, and their exact scores, all ``least`` or more."""
        parts = [(self.starts[t], self.starts[t + 1], n) for t, n in query.items()]
        lists = [(self.docs[a:b], self.impacts[a:b] * n) for a, b, n in parts if b > a]
        lower = np.zeros(len(self.ids), np.int64)
        start, stop = 0, step
        while True:
            for docs, gains in lists:
                lower[docs[start:stop]] += gains[start:stop]
            if len(lower) > k:
                least = max(least, int(np.partition(lower, len(lower) - k)[len(lower) - k]))
            unread = np.array([gains[stop] if len(gains) > stop else 0 for _, gains in lists], np.int64)
            able = np.flatnonzero(lower + unread.sum() >= least)
            if not unread.any():
                return able, lower[able]
            if len(able) * len(lists) <= _CHECKED:
                upper = lower[able] + self._unseen(able, lists, stop, unread)
                able, upper = able[upper >= least], upper[upper >= least]
                if np.array_equal(lower[able], upper):
                    return able, upper
            start, stop = stop, 2 * stop

    def _unseen(self, able: np.ndarray, lists: list, stop: int, unread: np.ndarray) -> np.ndarray:
        """What the lists can still add to each document of ``able``: nothing where it has appeared in their first ``stop``."""
        place = np.full(len(self.ids), -1)
        place[able] = np.arange(len(able))
        more = np.full(len(able), unread.sum())
        for (docs, _), bound in zip(lists, unread, strict=True):
            if bound:
                at = place[docs[:stop]]
                more[at[at >= 0]] -= bound
        return more


def _search(index: DataFrame, queries: list[dict[int, int]], weights: np.ndarray, documents: int, terms: int, k: int) -> DataFrame:
    """The best documents of each task for each query (by number), at least the ``k`` best of all among them."""
    schema = T.StructType([T.StructField("query", T.IntegerType()), index.schema["doc_id"], T.StructField("score", T.LongType())])

    def shards(batches):
        held, postings, docs = [], 0, 0
        for batch in batches:
            held.append(batch)
            postings, docs = postings + len(batch["terms"].flatten()), docs + len(batch)
            if postings >= _SHARD_POSTINGS or docs >= _SHARD_DOCS:
                yield pa.Table.from_batches(held).combine_chunks()
                held, postings, docs = [], 0, 0
        if docs:
            yield pa.Table.from_batches(held).combine_chunks()

    def search(batches):
        scores = [np.zeros(0, np.int64)] * len(queries)
        for table in shards(batches):
            ids, n, *lists = (column.combine_chunks() for column in table.columns)
            norms = 75 + 25 * n.to_numpy() * documents // terms
            sizes = pc.list_value_length(lists[0]).to_numpy()
            shard = Shard(ids, sizes, *(x.flatten().to_numpy().astype(np.int64) for x in lists), norms, weights)
            for number, query in enumerate(queries):
                least = int(scores[number][0]) if len(scores[number]) == k else 1
                at, found = shard.best(query, k, least)
                if not len(at):
                    continue
                both = pa.table({"doc_id": ids.take(pa.array(at)), "score": found})
                # Equal scores go to the smaller id, a missing one first.
                order = pc.sort_indices(both, [("score", "descending"), ("doc_id", "ascending")], null_placement="at_start")
                both = both.take(order[:k])
                scores[number] = np.sort(np.concatenate([scores[number], both["score"].to_numpy()]))[-k:]
                numbers = pa.array(np.full(len(both), number, np.int32))
                yield pa.RecordBatch.from_arrays([numbers, *(c.combine_chunks() for c in both.columns)], schema.fieldNames())

    return index.select("doc_id", "n", "terms", "times").mapInArrow(search, schema)


def _blocks(queries: DataFrame, id_col: str, text_col: str):
    """The queries as lists of (id, text), each of bounded size."""
    block, size = [], 0
    for row in queries.select(id_col, F.col(text_col).cast("string")).toLocalIterator():
        block.append((row[0], (row[1] or "").encode()))
        size += len(block[-1][1]) + 100
        if size >= _QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query, with ``rank`` from 1 and ``score``; ties go to the smaller id.

    Documents that share no weighty term with the query aren't listed, so there may be
    fewer. A NULL or empty text has no terms. Each row of either table counts
    as a document or query of its own, repeated ones and those without an id
    included; other columns are ignored. Without queries or documents the
    result is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kinds = [queries.schema[query_id].dataType, T.IntegerType(), docs.schema[id_col].dataType, T.LongType()]
    names = (query_id, "rank", id_col, "score")
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, kinds, strict=True)])
    found = []
    for block in _blocks(queries, query_id, query_text):
        wanted = [Counter(terms_of(text)) for _, text in block]
        vocabulary = sorted(set().union(*wanted))
        path = new_work_dir(spark, "terms")
        index_terms(docs, vocabulary, path, id_col, text_col)
        index = spark.read.parquet(path)
        documents, terms = index.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            break
        # One row for each term of the queries in this block.
        holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]
        numbers = {term: i for i, term in enumerate(vocabulary)}
        searched = [{numbers[term]: n for term, n in query.items() if weights[numbers[term]]} for query in wanted]
        best = _search(index, searched, np.array(weights, np.int64), documents, terms, k)
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
        ids = spark.createDataFrame(list(enumerate(q for q, _ in block)), T.StructType([T.StructField("query", T.IntegerType()), T.StructField("id", kinds[0])]))
        found.append(ranked.where(F.col("rank") <= k).join(ids, "query").select(F.col("id").alias(query_id), "rank", F.col("doc_id").alias(id_col), "score"))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
