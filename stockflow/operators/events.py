"""Row-level operators on the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import atp_from, is_mismatch, is_negative, iso_utc_text, parse_event_time, utc_date
from stockflow.schema import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    NORMALIZED_EVENT_COLUMNS,
    SNAPSHOT_COLUMNS,
    STOCK_UPDATE,
)


def normalize_events(events: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Add ``event_time`` (UTC instant of ``event_ts``) and its UTC ``event_date``.

    The original text is kept. Text that is not an ISO-8601 instant gives NULL
    for both columns instead of failing the job.
    """
    return events.withColumn("event_time", parse_event_time(ts_col)).withColumn(
        "event_date", utc_date("event_time")
    )


def of_kind(events: DataFrame, *kinds: str) -> DataFrame:
    """Rows whose ``event_type`` is exactly one of ``kinds`` (case and spaces matter)."""
    if len(kinds) == 1:
        return events.where(F.col("event_type") == F.lit(kinds[0]))
    return events.where(F.col("event_type").isin(*kinds))


def stock_out_rows(events: DataFrame) -> DataFrame:
    """Stock reports of exactly zero on hand; negative or NULL levels are not stock-outs."""
    return of_kind(events, STOCK_UPDATE).where(F.col("available_qty") == 0)


def event_quality_flags(events: DataFrame) -> DataFrame:
    """Every event with ``is_negative`` and ``is_mismatch`` flags; neither is ever NULL."""
    return events.select(
        *EVENT_COLUMNS,
        is_negative().alias("is_negative"),
        is_mismatch().alias("is_mismatch"),
    )


def with_region(positions: DataFrame, fulfillment_centers: DataFrame) -> DataFrame:
    """Attach each row's FC region by exact ``fc_id`` match; unknown FCs keep a NULL region.

    The FC table has one row per FC, so Spark's own size check broadcasts it and
    the large side need not be shuffled.
    """
    fcs = fulfillment_centers.select("fc_id", "region").dropDuplicates(["fc_id"])
    return positions.join(fcs, on="fc_id", how="left").select(
        *positions.columns, "region"
    )


def with_atp(rows: DataFrame) -> DataFrame:
    """Recompute ``atp_qty = max(available - allocated, 0)``; the old value becomes ``reported_atp_qty``."""
    out = []
    for c in rows.columns:
        if c == "atp_qty":
            out.append(atp_from("available_qty", "allocated_qty").cast("int").alias("atp_qty"))
            out.append(F.col("atp_qty").alias("reported_atp_qty"))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def snapshots(events: DataFrame) -> DataFrame:
    """Stock updates carrying a snapshot id (neither NULL nor empty), as the eight-column extract."""
    return of_kind(events, STOCK_UPDATE).where(
        F.col("inventory_snapshot_id").isNotNull() & (F.col("inventory_snapshot_id") != "")
    ).select(*SNAPSHOT_COLUMNS)


def to_event_shape(rows: DataFrame, kind: str | None = None, time_col: str | None = None) -> DataFrame:
    """Project rows onto the twelve event columns, typed NULLs for absent ones.

    ``kind`` sets ``event_type`` for every row; ``time_col`` names a timestamp
    column written into ``event_ts`` as ISO-8601 UTC text.
    """
    if kind is not None:
        rows = rows.withColumn("event_type", F.lit(kind))
    if time_col is not None:
        rows = rows.withColumn("event_ts", iso_utc_text(time_col))
    cols = []
    for field in EVENT_SCHEMA.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def select_normalized(events: DataFrame) -> DataFrame:
    """The twelve event columns followed by ``event_time`` and ``event_date``."""
    return events.select(*NORMALIZED_EVENT_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the operators above. ``EVENTS_CTE`` normalizes the log as
# ``normalize_events`` does: strict ISO-8601 shape, explicit zone or UTC.
def event_time_sql(col: str) -> str:
    """DuckDB expression for the UTC instant of ISO-8601 text, NULL for any other text."""
    return (
        rf"""CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?')
                AND substr({col}, 12, 2) < '24'
           THEN try_cast(CASE WHEN regexp_matches({col}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {col}
                              ELSE {col} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""
    )


EVENTS_CTE = f"""
ev AS (
  SELECT *, CAST(event_time AS DATE) AS event_date FROM (
    SELECT *, {event_time_sql("event_ts")} AS event_time
    FROM inventory_events))
"""

NORMALIZE_EVENTS_SQL = "WITH " + EVENTS_CTE + """
SELECT event_type, event_ts, sku_id, fc_id, region, order_id, qty, available_qty, allocated_qty,
       atp_qty, inventory_snapshot_id, reason, event_time, event_date
FROM ev
"""

EVENT_QUALITY_FLAGS_SQL = """
SELECT event_type, event_ts, sku_id, fc_id, region, order_id, qty, available_qty, allocated_qty,
       atp_qty, inventory_snapshot_id, reason,
       coalesce(available_qty < 0, false) AS is_negative,
       abs(coalesce(available_qty::BIGINT, 0) - coalesce(atp_qty::BIGINT, 0)
           - coalesce(allocated_qty::BIGINT, 0)) > 5 AS is_mismatch
FROM inventory_events
"""

WITH_REGION_SQL = """
SELECT p.sku_id, p.fc_id, p.available_qty, p.allocated_qty, p.as_of, f.region
FROM opening_positions p LEFT JOIN fulfillment_centers f ON p.fc_id = f.fc_id
"""

WITH_ATP_SQL = """
SELECT inventory_snapshot_id, event_ts, sku_id, fc_id, region, available_qty, allocated_qty,
       greatest(available_qty::BIGINT - allocated_qty::BIGINT, 0)::INTEGER AS atp_qty,
       atp_qty AS reported_atp_qty
FROM inventory_snapshots
"""
