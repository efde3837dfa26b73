"""Per-order views of the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import lag_minutes, utc_date
from stockflow.operators.events import EVENTS_CTE, of_kind
from stockflow.operators.metrics import FIRST_ALLOCATION_PAIRS_SQL, first_allocation_pairs
from stockflow.schema import ALLOCATED, BACKORDERED, ORDER_CREATED
from stockflow.session import materialize


def order_status(events: DataFrame) -> DataFrame:
    """One line per order id: lines, creation time, first allocation, outcome counts, status.

    A single grouped aggregate with conditional aggregates, so each order's rows
    are combined map-side before one shuffle on ``order_id``.
    """
    kind = F.col("event_type")
    return (
        of_kind(events, ORDER_CREATED, ALLOCATED, BACKORDERED)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_if(kind == ORDER_CREATED).alias("order_lines"),
            F.min(F.when(kind == ORDER_CREATED, F.col("event_time"))).alias("created_time"),
            F.min(F.when(kind == ALLOCATED, F.col("event_time"))).alias("first_allocated_time"),
            F.count_if(kind == ALLOCATED).alias("allocation_events"),
            F.count_if(kind == BACKORDERED).alias("backorder_events"),
        )
        .withColumn(
            "status",
            F.when(F.col("allocation_events") > 0, F.lit(ALLOCATED))
            .when(F.col("backorder_events") > 0, F.lit(BACKORDERED))
            .otherwise(F.lit("OPEN")),
        )
    )


def skus_ordered_together(events: DataFrame) -> DataFrame:
    """Pairs of SKUs that share orders: in how many, how many of those no single FC served, and their lift.

    Lift compares the shared orders with what chance would give: above 1 the two meet more often. Lines are
    reduced to one row per order, SKU and FC first, so events sent again change nothing.
    """
    lines = of_kind(events, ORDER_CREATED).where("order_id != ''").select("order_id", "sku_id", "fc_id").distinct()
    lines = materialize(lines)
    side = lambda name: lines.select("order_id", F.col("sku_id").alias(f"sku_{name}"), F.col("fc_id").alias(f"fc_{name}"))
    met = side("a").join(side("b"), "order_id").where("sku_a < sku_b")
    shared = met.groupBy("order_id", "sku_a", "sku_b").agg(F.max(F.col("fc_a") == F.col("fc_b")).alias("same_fc"))
    pairs = shared.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_together"), F.count_if(~F.col("same_fc")).alias("orders_split"))
    orders = lines.select("order_id").distinct().count()
    by_sku = materialize(lines.select("order_id", "sku_id").distinct().groupBy("sku_id").count())
    for name in "ab":
        pairs = pairs.join(by_sku.select(F.col("sku_id").alias(f"sku_{name}"), F.col("count").alias(f"with_{name}")), f"sku_{name}")
    lift = F.col("orders_together") * F.lit(orders) / (F.col("with_a") * F.col("with_b"))
    return pairs.select("sku_a", "sku_b", "orders_together", "orders_split", lift.alias("lift"))


SKUS_ORDERED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, sku_id, fc_id FROM inventory_events
           WHERE event_type = 'ORDER_CREATED' AND order_id <> ''),
s AS (SELECT sku_id, count(DISTINCT order_id) AS n FROM l GROUP BY sku_id),
p AS (SELECT order_id, a.sku_id AS sku_a, b.sku_id AS sku_b, bool_or(a.fc_id = b.fc_id) AS same_fc
      FROM l a JOIN l b USING (order_id) WHERE a.sku_id < b.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, count(*) AS orders_together, count(*) FILTER (WHERE NOT same_fc) AS orders_split,
       count(*) * (SELECT count(DISTINCT order_id) FROM l)::DOUBLE / (any_value(a.n) * any_value(b.n)) AS lift
FROM p JOIN s a ON a.sku_id = sku_a JOIN s b ON b.sku_id = sku_b GROUP BY sku_a, sku_b
"""


def backorders_later_allocated(events: DataFrame) -> DataFrame:
    """Orders allocated strictly after their first backorder, with the minutes it took.

    The first backorder per order is reduced to one row before it meets the
    allocations, so the join's build side holds one row per backordered order.
    """
    timed = events.where(F.col("event_time").isNotNull() & F.col("order_id").isNotNull())
    first_bo = (
        of_kind(timed, BACKORDERED)
        .groupBy("order_id")
        .agg(F.min("event_time").alias("first_backorder_time"))
    )
    allocs = of_kind(timed, ALLOCATED).select("order_id", F.col("event_time").alias("_t"))
    return (
        allocs.join(first_bo, "order_id")
        .where(F.col("_t") > F.col("first_backorder_time"))
        .groupBy("order_id", "first_backorder_time")
        .agg(F.min("_t").alias("first_allocation_after"))
        .select(
            "order_id",
            "first_backorder_time",
            "first_allocation_after",
            lag_minutes("first_allocation_after", "first_backorder_time").alias(
                "minutes_to_allocation"
            ),
        )
    )


def fc_backlog_daily(events: DataFrame) -> DataFrame:
    """Order lines still waiting for an allocation at the end of each UTC day, per order FC.

    A timed order line is open at the end of day D when it was created on or
    before D and its order's first allocation (any SKU or FC, as in
    ``first_allocation_pairs``) is missing or falls after D. ``opened`` counts
    lines created that day, ``cleared`` lines open at an earlier day's end whose
    first allocation came that day, and ``open_at_end`` the backlog.

    Each FC has a row for the days on which lines were opened or cleared; on any
    other day the backlog stays as it was. A mistyped year therefore adds one
    day, not all days up to it.

    A line still open at the end of its creation day adds +1 to the backlog
    then and -1 on the day it is cleared. Both moves come from one pass over
    the lines and are summed map-side; a running sum over each FC's days gives
    the backlog.
    """
    lines = first_allocation_pairs(events).where(F.col("order_created_time").isNotNull()).select(
        "order_fc_id",
        utc_date("order_created_time").alias("_d0"),
        utc_date("allocated_time").alias("_d1"),
    )
    later = F.col("_d1") > F.col("_d0")
    carried = F.when(F.col("_d1").isNull() | later, 1).otherwise(0)

    def move(day: str, opened: int, cleared: int, delta: Column) -> Column:
        return F.struct(
            F.col(day).alias("day"), F.lit(opened).alias("_opened"), F.lit(cleared).alias("_cleared"), delta.alias("_delta")
        )

    opening = move("_d0", 1, 0, carried)
    moves = F.when(later, F.array(opening, move("_d1", 0, 1, F.lit(-1)))).otherwise(F.array(opening))
    daily = lines.select("order_fc_id", F.inline(moves)).groupBy("order_fc_id", "day").agg(
        F.sum("_opened").alias("opened"), F.sum("_cleared").alias("cleared"), F.sum("_delta").alias("_delta")
    )
    upto = Window.partitionBy("order_fc_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("order_fc_id", "day", "opened", "cleared", F.sum("_delta").over(upto).alias("open_at_end"))


ORDER_STATUS_SQL = "WITH " + EVENTS_CTE + """
SELECT order_id,
       count(*) FILTER (WHERE event_type = 'ORDER_CREATED')::BIGINT AS order_lines,
       min(event_time) FILTER (WHERE event_type = 'ORDER_CREATED') AS created_time,
       min(event_time) FILTER (WHERE event_type = 'ALLOCATED') AS first_allocated_time,
       count(*) FILTER (WHERE event_type = 'ALLOCATED')::BIGINT AS allocation_events,
       count(*) FILTER (WHERE event_type = 'BACKORDERED')::BIGINT AS backorder_events,
       CASE WHEN count(*) FILTER (WHERE event_type = 'ALLOCATED') > 0 THEN 'ALLOCATED'
            WHEN count(*) FILTER (WHERE event_type = 'BACKORDERED') > 0 THEN 'BACKORDERED'
            ELSE 'OPEN' END AS status
FROM ev
WHERE event_type IN ('ORDER_CREATED', 'ALLOCATED', 'BACKORDERED') AND order_id IS NOT NULL
GROUP BY order_id
"""

BACKORDERS_LATER_ALLOCATED_SQL = "WITH " + EVENTS_CTE + """,
b AS (SELECT order_id, min(event_time) AS first_backorder_time FROM ev
      WHERE event_type = 'BACKORDERED' AND event_time IS NOT NULL AND order_id IS NOT NULL
      GROUP BY order_id),
a AS (SELECT b.order_id, b.first_backorder_time, min(ev.event_time) AS first_allocation_after
      FROM b JOIN ev ON ev.order_id = b.order_id
      WHERE ev.event_type = 'ALLOCATED' AND ev.event_time > b.first_backorder_time
      GROUP BY b.order_id, b.first_backorder_time)
SELECT order_id, first_backorder_time, first_allocation_after,
       (floor(epoch(first_allocation_after))::BIGINT - floor(epoch(first_backorder_time))::BIGINT)
         / 60::DOUBLE AS minutes_to_allocation
FROM a
"""

FC_BACKLOG_DAILY_SQL = "WITH " + EVENTS_CTE + """,
fp AS (""" + FIRST_ALLOCATION_PAIRS_SQL + """),
l AS (SELECT order_fc_id, CAST(order_created_time AS DATE) AS d0, CAST(allocated_time AS DATE) AS d1
      FROM fp WHERE order_created_time IS NOT NULL),
days AS (SELECT order_fc_id, d0 AS day FROM l UNION SELECT order_fc_id, d1 FROM l WHERE d1 > d0)
SELECT days.order_fc_id, days.day,
       (SELECT count(*) FROM l WHERE l.order_fc_id IS NOT DISTINCT FROM days.order_fc_id
          AND l.d0 = days.day)::BIGINT AS opened,
       (SELECT count(*) FROM l WHERE l.order_fc_id IS NOT DISTINCT FROM days.order_fc_id
          AND l.d1 = days.day AND l.d1 > l.d0)::BIGINT AS cleared,
       (SELECT count(*) FROM l WHERE l.order_fc_id IS NOT DISTINCT FROM days.order_fc_id
          AND l.d0 <= days.day AND (l.d1 IS NULL OR l.d1 > days.day))::BIGINT AS open_at_end
FROM days
"""
