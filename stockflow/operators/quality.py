"""Data-quality reports on the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.events import EVENTS_CTE, event_time_sql, normalize_events
from stockflow.schema import (
    ALLOCATED,
    BACKORDERED,
    EVENT_COLUMNS,
    EVENT_KINDS,
    INVENTORY_ADJUSTMENT,
    NORMALIZED_EVENT_COLUMNS,
    ORDER_CREATED,
    STOCK_UPDATE,
)
from stockflow.session import materialize

# Up to this many hashes of repeated rows (some 100 MB) are sent to every executor; more are joined by a shuffle.
SENT_HASHES = 4_000_000


def _fc_lookup(fulfillment_centers: DataFrame) -> DataFrame:
    return fulfillment_centers.select("fc_id", "region").dropDuplicates(["fc_id"])


def unknown_fc_events(events: DataFrame, fulfillment_centers: DataFrame) -> DataFrame:
    """Events naming an FC the FC table does not list, counted per FC id and kind."""
    return (
        events.join(_fc_lookup(fulfillment_centers).select("fc_id"), "fc_id", "left_anti")
        .groupBy("fc_id", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def clean_events(events: DataFrame, fulfillment_centers: DataFrame) -> DataFrame:
    """The event log in one spelling, each event once, with the ``problem`` that makes a row unusable (NULL for none).

    Kinds and ids lose the spaces around them and are upper-cased, an empty order id becomes NULL, and the
    region is that of the FC table. The first problem that applies is named: ``unknown_kind``, ``bad_time`` or ``unknown_fc``.
    """
    plain = lambda c: F.upper(F.trim(c)).alias(c)
    ids = {"event_type": plain("event_type"), "sku_id": plain("sku_id"), "fc_id": plain("fc_id")}
    ids["order_id"] = F.nullif(F.upper(F.trim("order_id")), F.lit("")).alias("order_id")
    other = [c for c in EVENT_COLUMNS if c not in ids and c != "region"]
    once = events.select(*ids.values(), *other).distinct()
    fcs = _fc_lookup(fulfillment_centers).withColumn("_known", F.lit(True))
    found = normalize_events(once.join(fcs, "fc_id", "left"))
    problem = (
        F.when(~F.coalesce(F.col("event_type").isin(*EVENT_KINDS), F.lit(False)), F.lit("unknown_kind"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("_known").isNull(), F.lit("unknown_fc"))
    )
    return found.select(*NORMALIZED_EVENT_COLUMNS, problem.alias("problem"))


def region_mismatch_events(events: DataFrame, fulfillment_centers: DataFrame) -> DataFrame:
    """Events at a known FC whose copied region is NULL or differs (case-sensitively) from the FC's."""
    fcs = _fc_lookup(fulfillment_centers).withColumnRenamed("region", "expected_region")
    return (
        events.select("fc_id", F.col("region").alias("event_region"))
        .join(fcs, "fc_id")
        .where(F.col("event_region").isNull() | (F.col("event_region") != F.col("expected_region")))
        .groupBy("fc_id", "event_region", "expected_region")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Distinct event rows that occur at least twice, with their number of copies.

    Rows are first counted by a hash of 64 bits, so that only those whose hash occurs again are held and compared whole.
    """
    rows = events.select(*EVENT_COLUMNS, F.xxhash64(*EVENT_COLUMNS).alias("_hash"))
    repeated = materialize(rows.groupBy("_hash").count().where("count >= 2").select("_hash"))
    if repeated.count() <= SENT_HASHES:
        repeated = F.broadcast(repeated)
    return (
        rows.join(repeated, "_hash", "left_semi")
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def fc_daily_summary(events: DataFrame) -> DataFrame:
    """Orders, outcomes, stock-outs and net adjustment per FC and UTC day."""
    kind = F.col("event_type")
    adjustment = kind == INVENTORY_ADJUSTMENT
    return (
        events.where(F.col("event_date").isNotNull() & kind.isin(*EVENT_KINDS))
        .groupBy("fc_id", "event_date")
        .agg(
            F.count_if(kind == ORDER_CREATED).alias("orders"),
            F.count_if(kind == ALLOCATED).alias("allocations"),
            F.count_if(kind == BACKORDERED).alias("backorders"),
            F.count_if((kind == STOCK_UPDATE) & (F.col("available_qty") == 0)).alias("stock_outs"),
            F.count_if(adjustment).alias("adjustments"),
            F.sum(F.when(adjustment, F.coalesce(F.col("qty").cast("long"), F.lit(0))).otherwise(0))
            .cast("long")
            .alias("adjustment_net_qty"),
        )
    )


UNKNOWN_FC_EVENTS_SQL = """
SELECT fc_id, event_type, count(*)::BIGINT AS events FROM inventory_events e
WHERE NOT EXISTS (SELECT 1 FROM fulfillment_centers f WHERE f.fc_id = e.fc_id)
GROUP BY fc_id, event_type
"""

REGION_MISMATCH_EVENTS_SQL = """
SELECT e.fc_id, e.region AS event_region, f.region AS expected_region, count(*)::BIGINT AS events
FROM inventory_events e JOIN fulfillment_centers f ON e.fc_id = f.fc_id
WHERE e.region IS NULL OR e.region <> f.region
GROUP BY e.fc_id, e.region, f.region
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_type, event_ts, sku_id, fc_id, region, order_id, qty, available_qty, allocated_qty,
       atp_qty, inventory_snapshot_id, reason, count(*)::BIGINT AS copies
FROM inventory_events
GROUP BY ALL HAVING count(*) >= 2
"""

FC_DAILY_SUMMARY_SQL = "WITH " + EVENTS_CTE + """
SELECT fc_id, event_date,
       count(*) FILTER (WHERE event_type = 'ORDER_CREATED')::BIGINT AS orders,
       count(*) FILTER (WHERE event_type = 'ALLOCATED')::BIGINT AS allocations,
       count(*) FILTER (WHERE event_type = 'BACKORDERED')::BIGINT AS backorders,
       count(*) FILTER (WHERE event_type = 'STOCK_UPDATE' AND available_qty = 0)::BIGINT AS stock_outs,
       count(*) FILTER (WHERE event_type = 'INVENTORY_ADJUSTMENT')::BIGINT AS adjustments,
       coalesce(sum(coalesce(qty, 0)) FILTER (WHERE event_type = 'INVENTORY_ADJUSTMENT'), 0)::BIGINT
         AS adjustment_net_qty
FROM ev
WHERE event_date IS NOT NULL
  AND event_type IN ('STOCK_UPDATE', 'ORDER_CREATED', 'ALLOCATED', 'BACKORDERED', 'INVENTORY_ADJUSTMENT')
GROUP BY fc_id, event_date
"""

CLEAN_EVENTS_SQL = f"""
WITH c AS (
  SELECT DISTINCT upper(trim(event_type, ' ')) AS event_type, event_ts, upper(trim(sku_id, ' ')) AS sku_id,
         upper(trim(fc_id, ' ')) AS fc_id, nullif(upper(trim(order_id, ' ')), '') AS order_id, qty, available_qty,
         allocated_qty, atp_qty, inventory_snapshot_id, reason, {event_time_sql("event_ts")} AS event_time
  FROM inventory_events)
SELECT event_type, event_ts, sku_id, fc_id, f.region, order_id, qty, available_qty, allocated_qty, atp_qty,
       inventory_snapshot_id, reason, event_time, event_time::DATE AS event_date,
       CASE WHEN event_type NOT IN ('STOCK_UPDATE', 'ORDER_CREATED', 'ALLOCATED', 'BACKORDERED', 'INVENTORY_ADJUSTMENT')
            THEN 'unknown_kind'
            WHEN event_time IS NULL THEN 'bad_time' WHEN f.fc_id IS NULL THEN 'unknown_fc' END AS problem
FROM c LEFT JOIN fulfillment_centers f USING (fc_id)
"""
