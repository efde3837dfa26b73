"""Fixed row orders of the metric tables and the top-N lookup by public name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Public lookup name -> stored table name.
PUBLIC_NAMES = {
    "stock-outs": "stock_outs",
    "backorders": "backorders",
    "inventory-accuracy": "inventory_accuracy",
    "allocation-success": "allocation_success_5m",
    "allocation-lag": "allocation_lag",
}

# Each table's order: its ranking columns (column, descending), then its group
# key ascending so that the order is total and a limited result repeatable.
TABLE_ORDER = {
    "stock_outs": (
        [("stock_out_count", True), ("last_stock_out_time", True)],
        ["sku_id", "fc_id", "region"],
    ),
    "backorders": (
        [("backordered_qty", True), ("orders_affected", True)],
        ["sku_id", "fc_id", "region"],
    ),
    "inventory_accuracy": (
        [("negative_inventory_count", True), ("mismatch_count", True)],
        ["sku_id", "fc_id", "region"],
    ),
    "allocation_success_5m": (
        [("bucket_start", True)],
        ["order_fc_id", "order_region"],
    ),
    "allocation_lag": (
        [("p95_lag_minutes", True)],
        ["order_sku_id", "order_fc_id", "order_region"],
    ),
}

DEFAULT_LIMIT = 50
MAX_LIMIT = 500


class UnknownMetricError(KeyError):
    """The public name does not denote a metric table."""


class MissingMetricTableError(FileNotFoundError):
    """The public name is known but its table has not been written."""


def sort_columns(table: str) -> list[Column]:
    """Total sort order of ``table``: ranking columns, then the key, NULLs last everywhere."""
    ranking, key = TABLE_ORDER[table]
    cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in ranking]
    return cols + [F.col(c).asc_nulls_last() for c in key]


def resolve_public_name(name: str) -> str:
    """Stored table name for a public lookup name; :class:`UnknownMetricError` otherwise."""
    try:
        return PUBLIC_NAMES[name]
    except KeyError:
        raise UnknownMetricError(f"unknown metric table: {name!r}") from None


def check_limit(limit) -> int:
    """A row limit must be an integer from 1 to 500 (booleans and text are rejected)."""
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise ValueError(f"limit must be an integer from 1 to {MAX_LIMIT}, got {limit!r}")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_LIMIT}, got {limit}")
    return limit


def ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with their 1-based position.

    ``limit`` after a sort plans as a top-k (each task keeps ``n`` rows), so the
    position is numbered over at most ``n`` rows in one small final step.
    """
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def top_rows(table: DataFrame, table_name: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """First ``limit`` rows of a metric table in its fixed total order, with ``rank_no``."""
    return ranked(table, sort_columns(table_name), check_limit(limit))
