"""Stock positions at many instants, and what they say about backorders."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from stockflow.functions import epoch_seconds
from stockflow.operators.events import EVENTS_CTE, of_kind
from stockflow.operators.ledger import CHUNK_SECONDS
from stockflow.schema import BACKORDERED, EVENT_KINDS, POSITION_KEY
from stockflow.session import materialize, ship_package

_KEY = list(POSITION_KEY)
# SKUs with more events and moments than this are split by time.
HOT_ROWS = 100_000


def _timed(events: DataFrame) -> DataFrame:
    return of_kind(events, *EVENT_KINDS).where(F.col("event_time").isNotNull())


def positions_at(
    events: DataFrame, moments: DataFrame, at: str, chunk_seconds: int = CHUNK_SECONDS, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Each row of ``moments`` with the latest position of its SKU at every FC at its own instant, the column ``at``.

    Positions are chosen as in :func:`~stockflow.operators.ledger.positions`. The added column ``positions`` has one
    struct of event_time, allocated_qty, available_qty, atp_qty and fc_id for each FC that has a position of the
    SKU by then, in no fixed order; it is empty where none has.

    Events and moments of a SKU are read once in order of time, with the latest position of each FC at hand, so
    a moment is one row however many FCs there are. A SKU with more than ``hot_rows`` rows is split into chunks of
    time, and the last position of each FC before a chunk enters it as its first rows.
    """
    ship_package(events.sparkSession)
    position = F.struct("event_time", "allocated_qty", "available_qty", "atp_qty", "fc_id").alias("position")
    known = _timed(events).where("sku_id is not null and fc_id is not null").select("sku_id", F.col("event_time").alias("at"), position)
    asked = moments.select("sku_id", F.col(at).alias("at"), F.struct("*").alias("moment"))

    sizes = known.select("sku_id").union(asked.select("sku_id")).groupBy("sku_id").count()
    hot = materialize(sizes.where(F.col("count") > hot_rows).select("sku_id", F.lit(True).alias("hot")))
    chunk = F.when(F.col("hot"), F.floor(epoch_seconds("at") / chunk_seconds)).alias("chunk")
    chunked = lambda df: df.join(F.broadcast(hot), "sku_id", "left").select(*df.columns, chunk)
    known, asked = chunked(known), chunked(asked)
    rows = known.unionByName(asked, allowMissingColumns=True)
    if not hot.isEmpty():
        rows = rows.unionByName(_carried(known, asked), allowMissingColumns=True)

    # At the same instant events come before moments, and among them the one that settles a tie comes last.
    order = ["at", F.col("moment").isNotNull(), *(f"position.{c}" for c in ("allocated_qty", "available_qty", "atp_qty"))]
    ordered = rows.select("sku_id", "chunk", "at", "position", "moment").repartition("sku_id", "chunk")
    found = StructType([StructField("moment", rows.schema["moment"].dataType), StructField("positions", ArrayType(rows.schema["position"].dataType))])
    return ordered.sortWithinPartitions("sku_id", "chunk", *order).mapInArrow(_latest_positions, found).select("moment.*", "positions")


def _carried(known: DataFrame, asked: DataFrame) -> DataFrame:
    """For each chunk with moments, the last position of each FC in all chunks before it."""
    key = ["sku_id", "fc_id"]
    last = known.where("chunk is not null").groupBy("sku_id", F.col("position.fc_id").alias("fc_id"), "chunk")
    last = last.agg(F.max("position").alias("last"), F.lit(False).alias("asked"))
    wanted = asked.where("chunk is not null").select("sku_id", "chunk").distinct().join(last.select(*key).distinct(), "sku_id")
    before = Window.partitionBy(*key).orderBy("chunk").rangeBetween(Window.unboundedPreceding, -1)
    both = last.unionByName(wanted.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    carried = both.withColumn("position", F.max("last").over(before)).where("asked and position is not null")
    return carried.select("sku_id", "chunk", F.col("position.event_time").alias("at"), "position")


def _latest_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moments with the latest position of each FC, from rows in order of SKU, chunk and time."""
    group, latest = None, {}  # of each FC, the number of the row with its latest position
    before = None  # those rows, from earlier batches
    for batch in batches:
        rows = pa.Table.from_batches([batch] if before is None else [*before.to_batches(), batch]).combine_chunks()
        position, moment = rows["position"].combine_chunks(), rows["moment"].combine_chunks()
        asked, positions, ends = [], [], [0]
        old = 0 if before is None else before.num_rows
        columns = (batch["sku_id"], batch["chunk"], batch["position"].field("fc_id"), batch["moment"].is_valid())
        for i, (sku, chunk, fc, is_moment) in enumerate(zip(*(c.to_pylist() for c in columns)), old):
            if (sku, chunk) != group:
                group, latest = (sku, chunk), {}
            if is_moment:
                asked.append(i)
                positions.extend(latest.values())
                ends.append(len(positions))
            else:
                latest[fc] = i
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), position.take(pa.array(positions, pa.int64())))
        yield pa.RecordBatch.from_arrays([moment.take(pa.array(asked, pa.int64())), found], ["moment", "positions"])
        before = rows.take(pa.array(list(latest.values()), pa.int64()))
        latest = {fc: i for i, fc in enumerate(latest)}


def _active(fulfillment_centers: DataFrame) -> DataFrame:
    return fulfillment_centers.where("is_active").select("fc_id").distinct()


def backorder_alternatives(
    events: DataFrame, fulfillment_centers: DataFrame, chunk_seconds: int = CHUNK_SECONDS, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Every timed backorder with the number of other active FCs that could have filled it then, and the best of them.

    An FC could if its latest known ATP of the SKU was at least the backordered quantity; the best had the most,
    ties going to the first id. Backorders are judged one by one: none takes stock from another.
    """
    backorders = of_kind(events, BACKORDERED).where(F.col("event_time").isNotNull() & F.col("qty").isNotNull())
    backorders = backorders.select("order_id", *_KEY, "qty", F.col("event_time").alias("backorder_time"))
    at_active = events.join(_active(fulfillment_centers), "fc_id", "left_semi")
    able = F.filter("positions", lambda p: (p["fc_id"] != F.col("fc_id")) & (p["atp_qty"] >= F.col("qty")))
    most_first = lambda p: F.struct((-p["atp_qty"].cast("long")).alias("atp"), p["fc_id"].alias("fc_id"))
    found = positions_at(at_active, backorders, "backorder_time", chunk_seconds, hot_rows).withColumn("able", F.transform(able, most_first))
    best = F.array_min("able")
    return found.select(
        "order_id",
        *_KEY,
        "qty",
        "backorder_time",
        F.size("able").cast("long").alias("candidate_fcs"),
        best["fc_id"].alias("best_fc_id"),
        (-best["atp"]).cast("int").alias("best_atp_qty"),
    )


BACKORDER_ALTERNATIVES_SQL = "WITH " + EVENTS_CTE + """,
b AS (SELECT *, row_number() OVER () AS n FROM ev
      WHERE event_type = 'BACKORDERED' AND event_time IS NOT NULL AND qty IS NOT NULL),
p AS (SELECT b.n, b.qty, p.fc_id, p.atp_qty,
             row_number() OVER (PARTITION BY b.n, p.fc_id
                                ORDER BY p.event_time DESC, p.allocated_qty DESC NULLS LAST,
                                         p.available_qty DESC NULLS LAST, p.atp_qty DESC NULLS LAST) AS latest
      FROM b JOIN ev p ON p.sku_id = b.sku_id AND p.fc_id <> b.fc_id AND p.event_time <= b.event_time
      WHERE p.event_type IN ('STOCK_UPDATE', 'ORDER_CREATED', 'ALLOCATED', 'BACKORDERED', 'INVENTORY_ADJUSTMENT')
        AND p.fc_id IN (SELECT fc_id FROM fulfillment_centers WHERE is_active)),
c AS (SELECT n, count(*) AS fcs, first(fc_id ORDER BY atp_qty DESC, fc_id) AS best, max(atp_qty) AS atp
      FROM p WHERE latest = 1 AND atp_qty >= qty GROUP BY n)
SELECT order_id, sku_id, fc_id, qty, event_time AS backorder_time, coalesce(fcs, 0) AS candidate_fcs,
       best AS best_fc_id, atp AS best_atp_qty
FROM b LEFT JOIN c USING (n)
"""
