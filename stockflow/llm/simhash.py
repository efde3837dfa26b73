"""Near-duplicate documents by SimHash fingerprints, linked exactly with vantage-point trees.

Texts that share most of their word shingles have 64-bit fingerprints that
differ in few bits. Finding all such pairs by comparing everything with
everything grows with the square of the corpus. A vantage-point tree splits
the fingerprints by their distance from chosen ones; by the triangle inequality
a fingerprint can only have near ones beyond a border that it lies close to.

Spark deals the fingerprints out by the leaves of such a tree, fitted on a
sample. Each one is also sent to the later shards that its search radius
reaches, so no pair is missed. In a shard another tree finds the near ones.
Copies share one fingerprint, and a fingerprint is linked once to each group it
is near to, so large groups of copies never turn into all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.components import connected_components, join_frequent
from stockflow.llm.sampling import hash_chance
from stockflow.session import load_table, materialize, ship_package

SEED = 42
_VOTES_AT_A_TIME = 1 << 15
_LEAF_BITS = 20  # of a shard's number, for its leaf in the last tree
_DEALT = "shard long, guest boolean, fingerprint long"


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of ``text`` as a signed 64-bit integer; 0 without words.

    A bit is set when more than half of the shingles' XXH64 hashes have it.
    """
    words = text.encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate([[0], ends + 1])[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], ">u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_A_TIME):
        some = hashes[start : start + _VOTES_AT_A_TIME].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1).sum(0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def add_simhash(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and fingerprint (long) of every row; a NULL text counts as empty."""
    ship_package(docs.sparkSession)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])

    def run(batches):
        for batch in batches:
            prints = [simhash(text.as_py() or "", shingle_words) for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(prints, pa.int64())], schema.fieldNames())

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


class VantageTree:
    """Splits fingerprints by distance: within a radius of a vantage point, or beyond it.

    ``nodes`` holds (vantage point, radius, node within, node beyond); a
    negative child ~k is leaf number k. Leaves hold about ``leaf_rows`` points.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int, reach: int):
        self.nodes: list[tuple[int, int, int, int]] = []
        self.leaves = 0
        self.reach = reach
        self.root = self._grow(points, leaf_rows)

    def _grow(self, points: np.ndarray, leaf_rows: int) -> int:
        if len(points) > leaf_rows:
            # Of a few candidates, the one with the fewest points near its border.
            best = None
            sample = points[:: max(1, len(points) // 512)]
            for vantage in points[:: max(1, len(points) // 12)]:
                away = np.bitwise_count(sample ^ vantage)
                radius = int(np.median(away))
                both = np.mean(np.abs(away.astype(int) - radius - 0.5) < self.reach + 0.5)
                if away.max() > radius and (best is None or both < best[0]):
                    best = both, vantage, radius
            if best:
                _, vantage, radius = best
                within = np.bitwise_count(points ^ vantage) <= radius
                at = len(self.nodes)
                self.nodes.append((0, 0, 0, 0))
                children = self._grow(points[within], leaf_rows), self._grow(points[~within], leaf_rows)
                self.nodes[at] = (vantage, radius, *children)
                return at
        self.leaves += 1
        return ~(self.leaves - 1)

    def visits(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the indexes of the points that may have others within ``reach`` there."""
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, which = stack.pop()
            if not len(which):
                continue
            if node < 0:
                yield ~node, which
                continue
            vantage, radius, within, beyond = self.nodes[node]
            away = np.bitwise_count(points[which] ^ vantage).astype(np.int16)
            stack += [(within, which[away - reach <= radius]), (beyond, which[away + reach > radius])]


def merge_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` points, the least one that the pairs (a, b) connect it to."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        for ends in (a, b):
            np.minimum.at(label, label[ends], low)
            np.minimum.at(label, ends, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


class Shard:
    """The fingerprints of one shard, grouped, and ready to be asked for near ones."""

    def __init__(self, points: np.ndarray, bits: int, leaf_rows: int = 128):
        self.points, self.bits = points, bits
        self.tree = VantageTree(points, leaf_rows, bits)
        self.members = dict(self.tree.visits(points, 0))
        self.group = np.arange(len(points))
        self.group = merge_labels(len(points), *self._links(points))

    def _links(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a point near it, one for each group of points in a leaf."""
        found = [(np.zeros(0, np.int64),) * 2]
        for leaf, which in self.tree.visits(queries, self.bits):
            members = self.members.get(leaf)
            if members is None:
                continue
            points = self.points[members]
            near = np.bitwise_count(points[:, None] ^ points) <= self.bits
            a, b = np.nonzero(near)
            group = merge_labels(len(points), a, b)
            order = np.argsort(group, kind="stable")
            heads = np.flatnonzero(np.diff(group[order], prepend=-1))
            for start in range(0, len(which), 4096):
                some = which[start : start + 4096]
                near = np.bitwise_count(queries[some][:, None] ^ points[order]) <= self.bits
                rows, columns = np.nonzero(near)
                if len(rows):
                    pairs = np.unique(rows * len(heads) + np.searchsorted(heads, columns, "right") - 1)
                    found.append((some[pairs // len(heads)], members[order[heads[pairs % len(heads)]]]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def own_links(self) -> tuple[np.ndarray, np.ndarray]:
        moved = self.group != np.arange(len(self.group))
        return self.points[moved], self.points[self.group[moved]]

    def links_to(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        which, points = self._links(queries)
        pairs = np.unique(np.stack([which, self.group[points]]), axis=1)
        return queries[pairs[0]], self.points[pairs[1]]


def _dealt(tree: VantageTree, part: int, points: np.ndarray, guests: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The points with the leaves of ``tree`` that they belong to or visit; leaves are numbered within ``part``."""
    home = np.zeros(len(points), np.int32)
    for leaf, which in tree.visits(points, 0):
        home[which] = leaf
    home[guests] = -1  # they only visit
    for leaf, which in tree.visits(points, tree.reach):
        which = which[home[which] <= leaf]  # one of the two ends of a pair is enough
        columns = [np.full(len(which), (part << _LEAF_BITS) + leaf), home[which] != leaf, points[which].view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "guest", "fingerprint"])


def _split_parts(dealt: DataFrame, parts: int, chance: float, leaf_rows: int, bits: int) -> DataFrame:
    """Deal each part out again by a tree of its own, fitted in its task on a sample that comes first."""

    def run(batches):
        current, sample, tree = None, [], None
        for batch in batches:
            part, guest, prints, later = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            prints = prints.view(np.uint64)
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(later.astype(np.int8)) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(part)]):
                if stop == start:
                    continue
                if part[start] != current or (later[start] and tree is None):
                    if sample:  # it is complete now
                        points = np.concatenate(sample)
                        tree = VantageTree(np.sort(points), leaf_rows, bits)
                        yield from _dealt(tree, current, points, np.zeros(len(points), bool))
                    if part[start] != current:
                        tree = None
                    current, sample = int(part[start]), []
                if not later[start]:
                    sample.append(prints[start:stop])
                    continue
                tree = tree or VantageTree(prints[:0], leaf_rows, bits)
                yield from _dealt(tree, current, prints[start:stop], guest[start:stop])
        if sample:
            points = np.concatenate(sample)
            yield from _dealt(VantageTree(np.sort(points), leaf_rows, bits), current, points, np.zeros(len(points), bool))

    later = F.col("guest") | (hash_chance("fingerprint") > chance)
    ordered = dealt.withColumn("later", later).repartition(parts, "shard").sortWithinPartitions("shard", "later")
    return ordered.mapInArrow(run, _DEALT)


def near_links(
    prints: DataFrame, bits: int, shard_rows: int = 16_384, sample_per_shard: int = 64, fan_out: int = 1024
) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``prints`` that differ in at most ``bits`` bits.

    Not every near pair is a row, but every one is connected by the rows. The
    tree that deals out the shards is fitted on about ``sample_per_shard``
    fingerprints for each shard; what it misjudges costs balance, never links.
    One tree deals out at most ``fan_out`` parts, so its sample has about
    ``fan_out * sample_per_shard`` fingerprints however many there are. Where
    more shards are needed, each part is dealt out again by a tree of its own.
    """
    ship_package(prints.sparkSession)
    total = prints.count()
    shards = max(1, 1 << math.ceil(math.log2(max(1, total / shard_rows))))
    parts = min(shards, fan_out)
    share = sample_per_shard / max(1, total)
    sample = prints.where(hash_chance("fingerprint") <= parts * share).select("fingerprint").toPandas()
    points = np.sort(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    tree = VantageTree(points, sample_per_shard, bits)

    def deal(batches):
        for batch in batches:
            points = batch[0].to_numpy(zero_copy_only=False).view(np.uint64)
            yield from _dealt(tree, 0, points, np.zeros(len(points), bool))

    def search(batches):
        current, own, shard = None, [], None
        for batch in batches:
            leaf, guest, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            prints = prints.view(np.uint64)
            cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(guest.astype(np.int8)) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(leaf)]):
                if stop == start:
                    continue
                if leaf[start] != current:
                    if own:
                        yield _links_batch(*Shard(np.concatenate(own), bits).own_links())
                    current, own, shard = leaf[start], [], None
                if not guest[start]:
                    own.append(prints[start:stop])
                    continue
                if own:
                    shard, own = Shard(np.concatenate(own), bits), []
                    yield _links_batch(*shard.own_links())
                if shard:
                    yield _links_batch(*shard.links_to(prints[start:stop]))
        if own:
            yield _links_batch(*Shard(np.concatenate(own), bits).own_links())

    dealt = prints.select("fingerprint").mapInArrow(deal, _DEALT)
    while parts < shards:
        finer = min(shards, parts * fan_out)
        dealt, parts = _split_parts(dealt, parts, finer * share, sample_per_shard, bits), finer
    ordered = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "guest")
    return ordered.mapInArrow(search, "a long, b long")


def _links_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    component_id is the smallest id that a document reaches over links, its
    own included. Texts without words (NULL ones too) have fingerprint 0 and
    are linked like any other. Repeated rows come back repeated. Rows with a
    NULL id take part, but name no component: it is NULL where no linked row
    has an id. Other columns are ignored; an empty table gives no rows.
    """
    prints = materialize(add_simhash(docs, shingle_words, id_col, text_col).withColumnRenamed(id_col, "_id"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("_id").alias("first_id"), F.count("*").alias("n")))
    groups = connected_components(near_links(distinct, bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    grouped = materialize(grouped.select("fingerprint", "first_id", "group", F.col("n").alias("copies")))
    named = materialize(grouped.groupBy("group").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n")))
    labels = join_frequent(grouped, named, "group").select("fingerprint", "component_id", F.col("copies").alias("n"))
    found = join_frequent(prints, materialize(labels), "fingerprint")
    return found.select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(load_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
