"""Batch jobs that replace the five metric tables.

Events parsed from JSON Lines are written once as columns, so the (expensive)
parsing runs once per run rather than once per table, and a lost executor cannot
take the parsed rows with it; the archive is columnar already and is read as it
is. The order/allocation pairs feed two tables and are written once too; the
three per-location tables come from one stored grouped aggregate. All of this
lies in the shared work folder, none of it among the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators.metrics import location_metrics, order_allocation_pairs
from stockflow.session import new_work_dir
from stockflow.sources.jsonl import read_jsonl
from stockflow.sources.metric_tables import METRIC_TABLES, metric_frames, write_metric_set
from stockflow.streaming.archive import read_archive


def write_metric_tables(spark: SparkSession, events: DataFrame, output_root: str) -> DataFrame:
    """Replace the five metric tables under ``output_root`` from normalized ``events``, all at once.

    ``events`` is read twice, so it should be a stored table.
    Returns one row per table with the number of rows written (0 for an empty
    table, which is still written).
    """
    work = new_work_dir(spark, "metric-tables")
    order_allocation_pairs(events).write.parquet(f"{work}/pairs")
    location_metrics(events).write.parquet(f"{work}/locations")
    frames = metric_frames(events, spark.read.parquet(f"{work}/pairs"), spark.read.parquet(f"{work}/locations"))
    return write_metric_set(spark, output_root, {name: frames[name] for name in METRIC_TABLES})


def batch_metrics_from_jsonl(spark: SparkSession, jsonl_path: str, output_root: str) -> DataFrame:
    """Read a JSON Lines event log with the fixed schema and replace the five metric tables."""
    parsed = f"{new_work_dir(spark, 'parsed-events')}/events"
    read_jsonl(spark, jsonl_path).write.parquet(parsed)
    return write_metric_tables(spark, spark.read.parquet(parsed), output_root)


def batch_metrics_from_archive(spark: SparkSession, archive_root: str, output_root: str) -> DataFrame:
    """Rebuild the five metric tables from the raw event archive (committed files only)."""
    return write_metric_tables(spark, read_archive(spark, archive_root), output_root)
