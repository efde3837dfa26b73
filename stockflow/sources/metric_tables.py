"""The five stored metric tables: writing them together and looking them up by public name.

Tables are written as a set. ``<root>/data`` holds the tables of all sets, and ``<root>/v=<number>`` lists where
those of one set lie. That list is written last and readers go by the newest complete one, so they
switch to all tables of a set at once, and a run that fails midway leaves the set before it in place.
Earlier sets stay readable by their number.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import metrics as m
from stockflow.operators.ranking import (
    DEFAULT_LIMIT,
    MissingMetricTableError,
    check_limit,
    resolve_public_name,
    sort_columns,
    top_rows,
)
from stockflow.streaming.live_tables import committed_versions

METRIC_TABLES = (
    "stock_outs",
    "backorders",
    "inventory_accuracy",
    "allocation_success_5m",
    "allocation_lag",
)
# Columns whose values may differ between two right runs.
APPROXIMATE = ("p95_lag_minutes",)
_LIST = "table_name string, row_count bigint, path string, load_date date, changed_rows bigint"


def metric_frames(
    events: DataFrame, pairs: DataFrame | None = None, location_figures: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The five metric tables over normalized ``events``.

    ``pairs`` (order/allocation pairs) and ``location_figures`` (from
    ``metrics.location_metrics``) may be passed precomputed, for example staged.
    """
    if pairs is None:
        pairs = m.order_allocation_pairs(events)
    if location_figures is None:
        location_figures = m.location_metrics(events)
    return {
        **m.split_location_metrics(location_figures),
        "allocation_success_5m": m.allocation_success(pairs, m.SUCCESS_BUCKET_MINUTES),
        "allocation_lag": m.allocation_lag_from_pairs(pairs, ordered=False),
    }


def set_paths(spark: SparkSession, root: str, number: int) -> dict[str, str]:
    """Where each table of a set lies."""
    return {r["table_name"]: r["path"] for r in spark.read.schema(_LIST).parquet(f"{root}/v={number}").collect()}


def write_metric_set(
    spark: SparkSession,
    root: str,
    frames: dict[str, DataFrame],
    load_date: dt.date | None = None,
    state: dict[str, str] | None = None,
) -> DataFrame:
    """Write tables as the new set under ``root``, rows in each table's fixed order; returns their names and row counts.

    A set of a daily load also lists its date, how many rows of each table are new or differ from the set
    before (approximate columns aside), and the paths of the stored ``state`` that the next load goes on from.
    """
    root, listed = root.rstrip("/"), []
    data = f"{root}/data/{uuid.uuid4().hex[:12]}"
    newest = max(committed_versions(spark, root), default=None)
    before = set_paths(spark, root, newest) if load_date and newest is not None else {}
    for name, table in frames.items():
        path = f"{data}/{name}"
        table.orderBy(*sort_columns(name)).write.parquet(path)
        stored, changed = spark.read.parquet(path), None
        rows = stored.count()
        if load_date:
            # Keys are unique in a table, so a row that the set before lacks is a new or changed one.
            old = before.get(name)
            changed = stored.drop(*APPROXIMATE).subtract(spark.read.parquet(old).drop(*APPROXIMATE)).count() if old else rows
        listed.append((name, rows, path, load_date, changed))
    listed += [(name, None, path, load_date, None) for name, path in (state or {}).items()]
    target = f"{root}/v={0 if newest is None else newest + 1}"
    spark.createDataFrame(listed, _LIST).coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).where("row_count is not null").select("table_name", "row_count")


def loaded_sets(spark: SparkSession, root: str) -> DataFrame:
    """For each daily load under ``root`` and each of its tables, the number of rows and of changed ones."""
    lists = [f"{root.rstrip('/')}/v={n}" for n in committed_versions(spark, root)]
    found = spark.read.schema(_LIST).parquet(*lists) if lists else spark.createDataFrame([], _LIST)
    return found.where("load_date is not null and row_count is not null").select("load_date", "table_name", "row_count", "changed_rows")


def read_metric(spark: SparkSession, root: str, public_name: str, number: int | None = None) -> DataFrame:
    """Stored metric table for a public name, from the newest set or the one with ``number``.

    An unknown name raises :class:`UnknownMetricError`; a known name whose table
    has not been written raises :class:`MissingMetricTableError`.
    """
    table, root = resolve_public_name(public_name), root.rstrip("/")
    sets = committed_versions(spark, root)
    wanted = number if number is not None else max(sets, default=None)
    found = spark.read.parquet(f"{root}/v={wanted}").where(F.col("table_name") == table).first() if wanted in sets else None
    if found is None:
        raise MissingMetricTableError(f"metric table {table!r} not found under {root}")
    return spark.read.parquet(found["path"])


def lookup(spark: SparkSession, root: str, public_name: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """First ``limit`` rows (1 to 500) of a stored metric table in its fixed order, with ``rank_no``."""
    check_limit(limit)
    return top_rows(read_metric(spark, root, public_name), resolve_public_name(public_name), limit)
