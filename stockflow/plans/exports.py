"""Queries that write a table or files under the shared work folder and read the result back.

Each run writes to a fresh folder under ``spark.checkpoint.dir`` (see
:func:`stockflow.session.new_work_dir`), so runs never overwrite each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import events as ev
from stockflow.operators import metrics as m
from stockflow.operators import quality as q
from stockflow.plans.warehouse import event_log
from stockflow.session import load_table, new_work_dir
from stockflow.sources import jsonl
from stockflow.sources import snapshots as snap
from stockflow.sources.metric_tables import lookup, write_metric_set


def events_jsonl_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the event log as JSON Lines (ISO UTC times, explicit nulls) and return its lines."""
    path = new_work_dir(spark, "events-jsonl")
    jsonl.write_jsonl(jsonl.export_columns(event_log(spark, root)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def snapshot_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write stock-update snapshots as CSV with a header and read them back with the fixed schema."""
    path = new_work_dir(spark, "snapshots-csv")
    snap.write_snapshots_csv(ev.snapshots(load_table(spark, root, "inventory_events")), path)
    return snap.read_snapshots_csv(spark, path)


def snapshot_load_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate the snapshot extract, write clean and quarantine tables, and return both together."""
    base = new_work_dir(spark, "snapshot-load")
    checked = snap.validate_snapshots(snap.with_schema(load_table(spark, root, "inventory_snapshots")))
    snap.split_snapshots(checked, f"{base}/clean", f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean").withColumn("problem", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{base}/quarantine"))


def write_clean_events(events: DataFrame, fulfillment_centers: DataFrame, path: str) -> None:
    """Write the cleaned log under ``path`` in one pass: usable rows to ``table=clean``, the others to ``table=quarantine``."""
    table = F.when(F.col("problem").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    q.clean_events(events, fulfillment_centers).withColumn("table", table).write.partitionBy("table").parquet(path)


def clean_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Clean the event log, write usable rows and those with a problem to tables of their own, and return both together."""
    path = new_work_dir(spark, "clean-events")
    write_clean_events(load_table(spark, root, "inventory_events"), load_table(spark, root, "fulfillment_centers"), path)
    return spark.read.parquet(path).drop("table")


def _stored_lookup(spark: SparkSession, root: str, table: str, public_name: str, limit: int) -> DataFrame:
    """Write one metric table under a fresh folder and serve a lookup from the stored copy."""
    metrics_root = new_work_dir(spark, "metric-tables")
    events = event_log(spark, root)
    frames = {
        "stock_outs": lambda: m.stock_outs(events, ordered=False),
        "backorders": lambda: m.backorders(events, ordered=False),
        "inventory_accuracy": lambda: m.inventory_accuracy(events, ordered=False),
        "allocation_success_5m": lambda: m.allocation_success_5m(events),
        "allocation_lag": lambda: m.allocation_lag(events, ordered=False),
    }
    write_metric_set(spark, metrics_root, {table: frames[table]()})
    return lookup(spark, metrics_root, public_name, limit)


def top_stock_outs(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Store the metric table, then look up its first ``limit`` rows by the public name ``stock-outs``."""
    return _stored_lookup(spark, root, "stock_outs", "stock-outs", limit)


def top_backorders(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Store the metric table, then look up its first ``limit`` rows by the public name ``backorders``."""
    return _stored_lookup(spark, root, "backorders", "backorders", limit)


def top_inventory_accuracy(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Store the metric table, then look up its first ``limit`` rows by the public name ``inventory-accuracy``."""
    return _stored_lookup(spark, root, "inventory_accuracy", "inventory-accuracy", limit)


def top_allocation_success(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Store the metric table, then look up its first ``limit`` rows by the public name ``allocation-success``."""
    return _stored_lookup(spark, root, "allocation_success_5m", "allocation-success", limit)


def top_allocation_lag(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Store the metric table, then look up its first ``limit`` rows by the public name ``allocation-lag``."""
    return _stored_lookup(spark, root, "allocation_lag", "allocation-lag", limit)


# Reference SQL (DuckDB dialect) for the lookups: the metric table in its
# fixed total order, first 50 rows, numbered from 1.
def _top_sql(table_sql: str, order: str) -> str:
    return (
        "WITH t AS (" + table_sql + f"""),
r AS (SELECT row_number() OVER (ORDER BY {order})::INTEGER AS rank_no, * FROM t)
SELECT * FROM r WHERE rank_no <= 50
"""
    )


_KEY_ORDER = "sku_id ASC NULLS LAST, fc_id ASC NULLS LAST, region ASC NULLS LAST"
TOP_STOCK_OUTS_SQL = _top_sql(
    m.STOCK_OUTS_SQL, f"stock_out_count DESC NULLS LAST, last_stock_out_time DESC NULLS LAST, {_KEY_ORDER}"
)
TOP_BACKORDERS_SQL = _top_sql(
    m.BACKORDERS_SQL, f"backordered_qty DESC NULLS LAST, orders_affected DESC NULLS LAST, {_KEY_ORDER}"
)
TOP_INVENTORY_ACCURACY_SQL = _top_sql(
    m.INVENTORY_ACCURACY_SQL,
    f"negative_inventory_count DESC NULLS LAST, mismatch_count DESC NULLS LAST, {_KEY_ORDER}",
)
TOP_ALLOCATION_SUCCESS_SQL = _top_sql(
    m.ALLOCATION_SUCCESS_5M_SQL,
    "bucket_start DESC NULLS LAST, order_fc_id ASC NULLS LAST, order_region ASC NULLS LAST",
)
TOP_ALLOCATION_LAG_SQL = _top_sql(
    m.ALLOCATION_LAG_SQL,
    "p95_lag_minutes DESC NULLS LAST, order_sku_id ASC NULLS LAST, order_fc_id ASC NULLS LAST, "
    "order_region ASC NULLS LAST",
)
