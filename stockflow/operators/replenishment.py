"""How long stock lasts, what will be ordered, and which fulfillment centers can supply which others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import in_window, interval_seconds, text_time_prefilter
from stockflow.operators.events import EVENTS_CTE, of_kind
from stockflow.operators.ledger import positions
from stockflow.schema import ORDER_CREATED, POSITION_KEY
from stockflow.session import materialize

_KEY = list(POSITION_KEY)


def ordered_quantity(events: DataFrame, as_of, window) -> DataFrame:
    """Ordered quantity per SKU and FC in the ``window`` before ``as_of`` (its end included), where it is above 0."""
    recent = in_window("event_time", as_of, window) & text_time_prefilter("event_ts", as_of, window)
    total = F.sum(F.coalesce(F.col("qty").cast("long"), F.lit(0))).alias("ordered_qty")
    return of_kind(events, ORDER_CREATED).where(recent).groupBy(*_KEY).agg(total).where("ordered_qty > 0")


def days_of_cover(events: DataFrame, as_of, window="7 days") -> DataFrame:
    """Days until each ordered SKU runs out at each FC: its latest ATP over its mean ordered quantity per day.

    A negative ATP counts as none. Without a known ATP the days are NULL.
    """
    stock = positions(events, as_of).select(*_KEY, "atp_qty")
    per_day = F.col("ordered_qty") / F.lit(interval_seconds(window) / 86400)
    days = F.when(F.col("atp_qty").isNotNull(), F.greatest("atp_qty", F.lit(0)) / per_day)
    return ordered_quantity(events, as_of, window).join(stock, _KEY, "left").select(*_KEY, "ordered_qty", "atp_qty", days.alias("days_of_cover"))


def stock_transfer_plan(events: DataFrame, fulfillment_centers: DataFrame, as_of, window="7 days") -> DataFrame:
    """Quantities to send from FCs with more stock than the ``window``'s orders to those with less, per SKU.

    The greatest surplus supplies the greatest shortage first, ties by FC id. Lined up so, the units of each
    FC take up an interval, and where a surplus overlaps a shortage, units move. A SKU
    has one row for each active FC, so few rows meet in its join.
    """
    active = fulfillment_centers.where("is_active").select("fc_id").distinct()
    at_active = events.join(active, "fc_id", "left_semi")
    both = positions(at_active, as_of).select(*_KEY, "atp_qty").join(ordered_quantity(at_active, as_of, window), _KEY, "full")
    none_below = lambda c: F.greatest(F.coalesce(F.col(c).cast("long"), F.lit(0)), F.lit(0))
    balance = both.select(*_KEY, (none_below("atp_qty") - none_below("ordered_qty")).alias("balance"))

    def lined_up(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select("sku_id", F.col("fc_id").alias(f"{name}_fc_id"), F.abs("balance").alias("units"))
        order = Window.partitionBy("sku_id").orderBy(F.desc("units"), f"{name}_fc_id").rowsBetween(Window.unboundedPreceding, 0)
        end = F.sum("units").over(order)
        return rows.select("sku_id", f"{name}_fc_id", (end - F.col("units")).alias(f"{name}_start"), end.alias(f"{name}_end"))

    sent, missing = lined_up(balance.where("balance > 0"), "from"), lined_up(balance.where("balance < 0"), "to")
    units = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return sent.join(missing, "sku_id").select("sku_id", "from_fc_id", "to_fc_id", units.alias("qty")).where("qty > 0")


def order_demand_forecast(events: DataFrame, forecast_date: str, history_days: int = 7) -> DataFrame:
    """The quantity of each SKU that will be ordered at each FC on ``forecast_date``, next to what was.

    The forecast is a straight line over a key's mean quantity per day of recent history. How far to trust that mean
    is learned from the day before: one line is fitted to that day's quantities of all keys over their means until
    then. Nothing dated ``forecast_date`` or later affects it. Keys without an earlier order have no row.
    """
    day, orders = F.lit(forecast_date).cast("date"), of_kind(events, ORDER_CREATED).where(F.col("event_date").isNotNull())
    age = F.datediff(day, "event_date")  # 0 on the day itself
    qty = F.coalesce(F.col("qty").cast("long"), F.lit(0))
    total = lambda first, last: F.coalesce(F.sum(F.when(age.between(first, last), qty)), F.lit(0))
    keys = orders.groupBy(*_KEY).agg(
        total(0, 0).alias("actual_qty"),
        total(1, 1).alias("last"),
        total(1, history_days).alias("recent"),
        total(2, history_days + 1).alias("older"),
        F.max(age).alias("oldest"),
    )
    keys = materialize(keys.where("oldest > 0"))
    # Only days on which anything was ordered count, as a log may begin later.
    days = orders.select(age.alias("age")).where(F.col("age").between(1, history_days + 1)).distinct()
    known = days.agg(F.count_if(F.col("age") <= history_days).alias("recent"), F.count_if(F.col("age") >= 2).alias("older")).first()
    mean = lambda name: F.col(name) / F.lit(float(max(1, known[name])))
    line = keys.where("oldest > 1").agg(F.regr_slope("last", mean("older")).alias("slope"), F.regr_intercept("last", mean("older")).alias("start")).first()
    # Rounded, as sums of doubles differ in their last digits from run to run.
    slope, start = (1.0, 0.0) if line["slope"] is None else (round(line["slope"], 6), round(line["start"], 6))
    forecast = F.greatest(F.lit(start) + F.lit(slope) * mean("recent"), F.lit(0.0))
    return keys.select(*_KEY, forecast.alias("forecast_qty"), "actual_qty")


_WEEK_CTE = "WITH " + EVENTS_CTE + """,
o AS (SELECT sku_id, fc_id, sum(coalesce(qty, 0))::BIGINT AS ordered_qty FROM ev
      WHERE event_type = 'ORDER_CREATED' AND event_time > TIMESTAMP '2026-03-02' AND event_time <= TIMESTAMP '2026-03-09'
      GROUP BY sku_id, fc_id HAVING sum(coalesce(qty, 0)) > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY sku_id, fc_id
                                   ORDER BY event_time DESC, allocated_qty DESC NULLS LAST,
                                            available_qty DESC NULLS LAST, atp_qty DESC NULLS LAST) AS latest
      FROM ev WHERE event_type IN ('STOCK_UPDATE', 'ORDER_CREATED', 'ALLOCATED', 'BACKORDERED', 'INVENTORY_ADJUSTMENT')
        AND event_time <= TIMESTAMP '2026-03-09'),
p AS (SELECT sku_id, fc_id, atp_qty FROM k WHERE latest = 1)
"""

DAYS_OF_COVER_SQL = _WEEK_CTE + """
SELECT sku_id, fc_id, ordered_qty, atp_qty, CASE WHEN atp_qty < 0 THEN 0 ELSE atp_qty END / (ordered_qty / 7.0) AS days_of_cover
FROM o LEFT JOIN p USING (sku_id, fc_id)
"""

# Unit by unit: the n-th surplus unit of a SKU goes to its n-th missing one.
STOCK_TRANSFER_PLAN_SQL = _WEEK_CTE + """,
b AS (SELECT sku_id, fc_id, greatest(coalesce(atp_qty, 0), 0) - coalesce(ordered_qty, 0) AS balance
      FROM p FULL JOIN o USING (sku_id, fc_id)
      WHERE fc_id IN (SELECT fc_id FROM fulfillment_centers WHERE is_active)),
u AS (SELECT sku_id, fc_id, balance > 0 AS surplus, abs(balance) AS size, unnest(range(abs(balance)::BIGINT)) AS i
      FROM b WHERE balance <> 0),
n AS (SELECT *, row_number() OVER (PARTITION BY sku_id, surplus ORDER BY size DESC, fc_id, i) AS n FROM u)
SELECT s.sku_id, s.fc_id AS from_fc_id, m.fc_id AS to_fc_id, count(*) AS qty
FROM n s JOIN n m ON s.surplus AND NOT m.surplus AND s.sku_id = m.sku_id AND s.n = m.n
GROUP BY ALL
"""
