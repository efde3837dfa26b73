"""Stock-count snapshot extract: CSV export and import, and load-time validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import atp_from, parse_event_time
from stockflow.operators.events import event_time_sql
from stockflow.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

# CSV options that keep every value exactly: no trimming, quotes doubled, line
# breaks allowed inside quotes. NULL is written as \N and stays distinct from
# empty text; text that itself begins with a backslash gets one more.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": "\\N",
}


def write_snapshots_csv(snapshot_rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the eight snapshot columns, in order, as CSV with one header row per file."""
    kept = lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)
    _texts(snapshot_rows.select(*SNAPSHOT_COLUMNS), kept).write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_snapshots_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot CSV extract with its explicit eight-column schema."""
    plain = lambda c: F.when(c.startswith("\\\\"), F.substr(c, F.lit(2))).otherwise(c)
    return _texts(spark.read.schema(SNAPSHOT_SCHEMA).options(**_CSV_OPTIONS).csv(path), plain)


def _texts(rows: DataFrame, change) -> DataFrame:
    """``rows`` with ``change`` applied to every text column."""
    return rows.withColumns({c: change(F.col(c)) for c, kind in rows.dtypes if kind == "string"})


def with_schema(rows: DataFrame) -> DataFrame:
    """Cast a loaded extract onto the fixed eight-column snapshot schema."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SNAPSHOT_SCHEMA.fields])


def validate_snapshots(rows: DataFrame) -> DataFrame:
    """Each snapshot row with ``snapshot_time`` and its first ``problem`` (NULL when valid).

    Checked in order: ``bad_time`` (unreadable time), ``missing_qty`` (a NULL
    quantity), ``negative`` (on-hand below 0), ``atp_formula`` (ATP differs from
    ``max(available - allocated, 0)``).
    """
    t = parse_event_time("event_ts")
    missing = (
        F.col("available_qty").isNull() | F.col("allocated_qty").isNull() | F.col("atp_qty").isNull()
    )
    problem = (
        F.when(t.isNull(), F.lit("bad_time"))
        .when(missing, F.lit("missing_qty"))
        .when(F.col("available_qty") < 0, F.lit("negative"))
        .when(
            F.col("atp_qty").cast("long") != atp_from("available_qty", "allocated_qty"),
            F.lit("atp_formula"),
        )
    )
    return rows.select(*SNAPSHOT_COLUMNS, t.alias("snapshot_time"), problem.alias("problem"))


def split_snapshots(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid rows to the clean table and the others, with their problem, to quarantine."""
    checked.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite").parquet(clean_path)
    checked.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def load_snapshots(spark: SparkSession, csv_path: str, clean_path: str, quarantine_path: str) -> None:
    """Read a CSV extract with the fixed schema, validate it and split clean rows from quarantine."""
    split_snapshots(validate_snapshots(read_snapshots_csv(spark, csv_path)), clean_path, quarantine_path)


# Reference SQL (DuckDB dialect) for the tests.
def _snapshot_validation_sql() -> str:
    return f"""
SELECT inventory_snapshot_id, event_ts, sku_id, fc_id, region, available_qty, allocated_qty, atp_qty,
       snapshot_time,
       CASE WHEN snapshot_time IS NULL THEN 'bad_time'
            WHEN available_qty IS NULL OR allocated_qty IS NULL OR atp_qty IS NULL THEN 'missing_qty'
            WHEN available_qty < 0 THEN 'negative'
            WHEN atp_qty <> greatest(available_qty::BIGINT - allocated_qty::BIGINT, 0) THEN 'atp_formula'
       END AS problem
FROM (SELECT *, {event_time_sql('event_ts')} AS snapshot_time FROM inventory_snapshots)
"""


SNAPSHOT_LOAD_VALIDATION_SQL = _snapshot_validation_sql()

SNAPSHOT_CSV_EXPORT_SQL = """
SELECT inventory_snapshot_id, event_ts, sku_id, fc_id, region, available_qty, allocated_qty, atp_qty
FROM inventory_events
WHERE event_type = 'STOCK_UPDATE' AND inventory_snapshot_id IS NOT NULL AND inventory_snapshot_id <> ''
"""
