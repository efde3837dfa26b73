"""Exact top-k search by inner product over integer vectors, with a KD-tree per shard.

Vectors are dealt out evenly over shards of bounded size. Each shard becomes a
KD-tree: median splits along the widest side, with a tight bounding box for
every node. A box gives an upper bound on a query's score against anything
inside, so a search visits the most promising box first and stops once no box
can beat its k-th best. A query first searches the shard that it lies in; the
k-th best from there goes along to all others, which then mostly prune.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.session import load_table, materialize, ship_package

_QUERIES_AT_A_TIME = 512
_KNOWN = "struct<score: long, id: long>"
_RESULT = "query_id long, id long, score long"


def scaled_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors as whole numbers, floor(scale * x); vectors with a missing or non-finite part go."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("long"))
    return vectors.where(finite).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector")).dropna()


class KdTree:
    """Vectors in leaf order, and for each node its rows, tight box and smallest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 256):
        order = np.lexsort((ids,))
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple[int, int, int, int]] = []  # first row, end row, children (0: none)
        self._split(0, len(ids), leaf_rows)
        rows = [slice(a, b) for a, b, _, _ in self.nodes]
        self.low = np.array([self.vectors[r].min(0) for r in rows])
        self.high = np.array([self.vectors[r].max(0) for r in rows])
        self.least_id = [int(self.ids[r].min()) for r in rows]
        size = float(np.abs(self.vectors).max(initial=0))
        self.exact_up_to = 2.0**53 / max(1.0, size * vectors.shape[1])

    def _split(self, start: int, stop: int, leaf_rows: int) -> int:
        at = len(self.nodes)
        self.nodes.append((start, stop, 0, 0))
        rows = self.vectors[start:stop]
        if stop - start > leaf_rows and rows.shape[1]:
            widest = int(np.argmax(rows.max(0) - rows.min(0)))
            order = np.argsort(rows[:, widest], kind="stable")  # equal values stay in the order of their ids
            self.vectors[start:stop], self.ids[start:stop] = rows[order], self.ids[start:stop][order]
            middle = (start + stop) // 2
            self.nodes[at] = (start, stop, self._split(start, middle, leaf_rows), self._split(middle, stop, leaf_rows))
        return at

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, known: list[tuple[int, int] | None]):
        """Yield (query id, id, score) of each query's best k here that beat its ``known`` k-th (score, id)."""
        # Floating-point products are exact while every sum stays below 2**53.
        kind = np.float64 if np.abs(queries).max(initial=0) < self.exact_up_to else np.int64
        vectors, queries = self.vectors.astype(kind), queries.astype(kind)
        bounds = np.maximum(queries, 0) @ self.high.T.astype(kind) + np.minimum(queries, 0) @ self.low.T.astype(kind)
        for own, query, bound, limit in zip(ids.tolist(), queries, bounds, known, strict=True):
            best: list[tuple[int, int]] = []  # a heap of (score, -id)
            floor = (limit[0], -limit[1]) if limit else None
            boxes = [(-int(bound[0]), self.least_id[0], 0)]
            while boxes:
                most, least, node = heapq.heappop(boxes)
                if floor and (-most, -least) <= floor:
                    if -most < floor[0]:
                        break
                    continue
                start, stop, left, right = self.nodes[node]
                if left:
                    for child in (left, right):
                        heapq.heappush(boxes, (-int(bound[child]), self.least_id[child], child))
                    continue
                scores = vectors[start:stop] @ query
                rows = np.flatnonzero(scores >= floor[0]) if floor else np.arange(stop - start)
                if len(rows) > k + 1:
                    # A repeated id could be the query's own, so one more than k for each of its rows.
                    spare = k + int(np.count_nonzero(self.ids[start:stop][rows] == own))
                    rows = rows[np.lexsort((self.ids[start:stop][rows], -scores[rows]))[:spare]]
                for score, other in zip(scores[rows].tolist(), self.ids[start:stop][rows].tolist(), strict=True):
                    if other == own:
                        continue
                    heapq.heappush(best, (int(score), -other))
                    if len(best) > k:
                        heapq.heappop(best)
                if len(best) == k and (floor is None or best[0] > floor):
                    floor = best[0]
            for score, other in best:
                yield own, -other, score


def top_scores(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 4096,
) -> DataFrame:
    """Each query's ``k`` best other vectors by the inner product of floor(scale * x).

    ``queries`` are rows like those of ``vectors``. Returns query_id, rank (from
    1), the id column and score; ties go to the smaller id, and queries with
    fewer than ``k`` candidates return all. A candidate with the query's own id
    is left out. Vectors that are NULL or hold a NULL or non-finite part, and
    rows with a NULL id, take no part. Only vectors as long as the query are
    compared. Rows repeated in id and vector count once; other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = scaled_vectors(vectors, scale, id_col, vector_col).distinct()
    asked = scaled_vectors(queries, scale, id_col, vector_col).distinct()
    shards = max(1, -(-vectors.count() // shard_rows))
    home = F.struct(F.size("vector").cast("long").alias("length"), F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).alias("number"))

    dealt = materialize(whole.select(home.alias("shard"), "id", "vector"))
    asked = materialize(asked.select(home.alias("shard"), "id", "vector"))
    first = materialize(_search(dealt, asked.withColumn("known", F.lit(None).cast(_KNOWN)), k, shards))

    # What a query found at home bounds what the other shards need to look for.
    last = F.min(F.struct("score", (-F.col("id")).alias("id")))
    kept = first.groupBy("query_id").agg(F.count("*").alias("found"), last.alias("worst"))
    worst = F.when(F.col("found") >= k, F.struct(F.col("worst.score").alias("score"), (-F.col("worst.id")).alias("id")))
    known = asked.join(kept.select(F.col("query_id").alias("id"), worst.alias("known")), "id", "left")
    places = dealt.select("shard").distinct().select("shard", F.col("shard.length").alias("length"))
    elsewhere = (
        known.withColumnRenamed("shard", "home")
        .join(places, F.size("vector") == F.col("length"))
        .where("shard != home")
        .select("shard", "id", "vector", "known")
    )
    found = first.union(_search(dealt, elsewhere, k, shards))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _search(vectors: DataFrame, queries: DataFrame, k: int, shards: int) -> DataFrame:
    """Run ``queries`` against the shard each row names; a shard's tree is built once and queries stream past it."""

    def run(batches):
        shard, rows, tree = None, [], None
        for batch in batches:
            parts = [batch["shard"].field(0), batch["shard"].field(1), batch["asks"]]
            keys = np.stack([c.to_numpy(zero_copy_only=False) for c in parts], 1)
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
                if start == stop:
                    continue
                if shard != tuple(keys[start, :2]):
                    shard, rows, tree = tuple(keys[start, :2]), [], None
                part = batch.slice(start, stop - start)
                ids = part["id"].to_numpy()
                whole = part["vector"].flatten().to_numpy().reshape(len(ids), keys[start, 0])
                if not keys[start, 2]:
                    rows.append((ids, whole))
                    continue
                if rows:
                    tree, rows = KdTree(*map(np.concatenate, zip(*rows))), []
                if tree is None:
                    continue
                known = [x and (x["score"], x["id"]) for x in part["known"].to_pylist()]
                for at in range(0, len(ids), _QUERIES_AT_A_TIME):
                    some = slice(at, at + _QUERIES_AT_A_TIME)
                    hits = list(tree.search(ids[some], whole[some], k, known[some]))
                    columns = zip(*hits, strict=True) if hits else [[], [], []]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    stored = vectors.withColumns({"known": F.lit(None).cast(_KNOWN), "asks": F.lit(0).cast("long")})
    rows = stored.unionByName(queries.withColumn("asks", F.lit(1).cast("long")))
    return rows.repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(run, _RESULT)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = load_table(spark, root, "embeddings")
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"))
