"""Connected components of a graph too large for one machine, and joins whose keys may be very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize

# At most so many keys count as frequent: those with more than this fraction of all rows.
FREQUENT_KEYS = 10_000


def join_frequent(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``values`` has for their ``key``, also where few keys hold most rows.

    ``values`` is a stored table with one row for each key and, in ``n``, about how many of ``rows`` have it.
    Fewer than :data:`FREQUENT_KEYS` keys can each have more than that fraction of the rows. Their values are
    sent to all tasks, so their rows stay where they are; the others are shuffled, none of them with a large share.
    """
    total = values.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.col("n") * FREQUENT_KEYS > total
    known = F.broadcast(values.where(frequent).drop("n"))
    others = rows.join(known.select(key), key, "left_anti").join(values.where(~frequent).drop("n"), key)
    return rows.join(known, key).unionByName(others)


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a, b), the smallest node it is connected to.

    Returns node and component. Every round points the neighbours of each node
    at the smallest among them, first the greater neighbours and then the
    others, until all nodes of a component point straight at its smallest one;
    that takes about as many rounds as the logarithm of the longest path. A node
    with very many links is summed up before it is shuffled, and its links are
    joined where they are read, so it is never one task's work.
    Links with a NULL end are ignored, repeated ones and loops do no harm, and
    no links give no rows.
    """
    links = _distinct(links.where("a != b"))
    state = _state(links)
    while True:
        links = _distinct(_point_at_least(_point_at_least(links, greater=True), greater=False))
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _distinct(links: DataFrame) -> DataFrame:
    """The links once each, from their greater to their smaller node."""
    return materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _point_at_least(links: DataFrame, greater: bool) -> DataFrame:
    """Link the greater (or the smaller) neighbours of each node, and it, to the least of them all."""
    around = links.select("a", "b")
    if greater:
        around = around.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("n"))
    least = materialize(least)
    moved = around.where("b > a") if greater else around
    near = join_frequent(moved, least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.union(least.select("a", F.col("least").alias("b"))).where("a != b")
