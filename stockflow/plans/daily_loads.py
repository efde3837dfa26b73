"""The five metric tables kept up to date by daily loads, with every day's set kept.

A load reads the day's messages only once and never counts earlier ones again. What it
needs of them is stored beside the tables:

* sums that later rows only add to: figures per location, orders per time bucket, and how
  many allocations had each lag;
* orders, allocations and backordered order ids, of which a load looks up those that the
  day's rows refer to. An allocation may come days after its order. The order then no longer
  counts as one without an allocation but once for each that it has.

The list that makes a new set of tables current also names this state, so both change at
once: a load that fails leaves the set before it and its state in place, and runs again from there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions import bucket_bounds, epoch_seconds, half_up_mean_minutes, utc_date
from stockflow.operators import metrics as m
from stockflow.operators.events import of_kind
from stockflow.schema import ALLOCATED, BACKORDERED, GROUP_KEY, NORMALIZED_EVENT_COLUMNS, ORDER_CREATED
from stockflow.session import load_table, materialize, new_work_dir
from stockflow.sources.messages import MESSAGE_ID, decode_values, distinct_messages
from stockflow.sources.metric_tables import loaded_sets, set_paths, write_metric_set
from stockflow.streaming.live_tables import committed_versions

_LOCATION_SUMS = (
    "stock_out_count",
    "_backorder_rows",
    "backordered_qty",
    "orders_affected",
    "negative_inventory_count",
    "mismatch_count",
)
_LOCATION_LATEST = ("last_stock_out_time", "last_backorder_time")
_BUCKET = ("bucket_start", "order_fc_id", "order_region")
_BUCKET_SUMS = ("orders_created", "orders_allocated_within_10_min")
_LAG_GROUP = ("order_sku_id", "order_fc_id", "order_region")
_LAG = (*_LAG_GROUP, "lag_seconds", "lag_minutes")
_ORDER = ("event_type", "order_id", "sku_id", "fc_id", "region", "qty", "atp_qty", "event_time")


def _added_up(tables: list[DataFrame], key: tuple[str, ...], sums: tuple[str, ...], latest: tuple[str, ...] = ()) -> DataFrame:
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest])


def _same(key: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in key])


def _new_pairs(events: DataFrame, orders: DataFrame | None, allocations: DataFrame | None) -> DataFrame:
    """Order/allocation pairs that the day's ``events`` add (``weight`` 1) or take back (-1), given earlier rows."""
    fresh = of_kind(events, ALLOCATED).where("order_id is not null")
    if orders is None:
        return m.order_allocation_pairs(events, fresh).withColumn("weight", F.lit(1))
    known = fresh.select("order_id", "event_time").union(allocations.select("order_id", "event_time"))
    # Earlier orders that get an allocation today; those without one so far stop counting as such.
    caught_up = materialize(orders.join(fresh, "order_id", "left_semi"))
    waited = caught_up.join(allocations, "order_id", "left_anti")
    added = m.order_allocation_pairs(events, known).union(m.order_allocation_pairs(caught_up, fresh))
    taken_back = m.order_allocation_pairs(waited, fresh.where("false"))
    return added.withColumn("weight", F.lit(1)).union(taken_back.withColumn("weight", F.lit(-1)))


def lag_from_counts(counts: DataFrame) -> DataFrame:
    """The allocation lag table from the number of ``pairs`` with each lag; its P95 is exact.

    Lags of a group are whole seconds, so even a group with very many pairs has few rows here.
    """
    known = F.when(F.col("lag_minutes").isNotNull(), F.col("pairs"))
    group = Window.partitionBy(*_LAG_GROUP)
    upto = group.orderBy("lag_minutes").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("_upto") * 100 >= F.col("_all") * int(m.LAG_QUANTILE * 100)
    figures = (
        counts.withColumns({"_upto": F.sum(known).over(upto), "_all": F.sum(known).over(group)})
        .groupBy(*_LAG_GROUP)
        .agg(
            F.sum("pairs").alias("allocated_orders"),
            F.sum(F.col("lag_seconds") * F.col("pairs")).alias("_lag_seconds"),
            F.coalesce(F.sum(known), F.lit(0)).alias("_lags"),
            F.min(F.when(reached, F.col("lag_minutes"))).alias("p95_lag_minutes"),
        )
    )
    mean = half_up_mean_minutes("_lag_seconds", "_lags").alias("avg_lag_minutes")
    return figures.select(*_LAG_GROUP, "allocated_orders", mean, "p95_lag_minutes")


def load_day(spark: SparkSession, root: str, events: DataFrame, load_date: dt.date) -> None:
    """Fold a day's normalized ``events`` (a stored table) into a new set of metric tables under ``root``.

    Loads run in the order of their dates. One that is complete already is left as it is;
    an earlier date than the newest is an error, as later sets would lack its rows.
    """
    root = root.rstrip("/")
    last = loaded_sets(spark, root).agg(F.max("load_date")).first()[0]
    if last is not None and load_date <= last:
        if loaded_sets(spark, root).where(F.col("load_date") == load_date).isEmpty():
            raise ValueError(f"{load_date} comes before the newest load, {last}")
        return
    sets = [set_paths(spark, root, n) for n in committed_versions(spark, root)]
    data, state = f"{root}/state/{uuid.uuid4().hex[:12]}", {}

    def earlier(name: str) -> DataFrame | None:
        paths = [s[name] for s in sets if name in s]
        return spark.read.parquet(*paths) if paths else None

    def before(name: str) -> list[DataFrame]:
        return [spark.read.parquet(sets[-1][name])] if sets else []

    def store(name: str, table: DataFrame) -> DataFrame:
        state[name] = f"{data}/{name}"
        table.write.parquet(state[name])
        return spark.read.parquet(state[name])

    # Backordered order ids count once per location, whatever the day.
    backordered, seen = of_kind(events, BACKORDERED).where("order_id is not null"), earlier("_backordered")
    backordered = backordered.select(*GROUP_KEY, "order_id").distinct()
    if seen is not None:
        backordered = backordered.alias("new").join(seen.alias("old"), _same((*GROUP_KEY, "order_id")), "left_anti")
    affected = store("_backordered", backordered).groupBy(*GROUP_KEY).agg(F.count("*").alias("orders_affected"))
    today = m.location_metrics(events).withColumn("orders_affected", F.lit(0).cast("long"))
    locations = _added_up([*before("_locations"), today, affected], GROUP_KEY, _LOCATION_SUMS, _LOCATION_LATEST)
    locations = store("_locations", locations)

    pairs = materialize(_new_pairs(events, earlier("_orders"), earlier("_allocations")))
    store("_orders", of_kind(events, ORDER_CREATED).where("order_id is not null").select(*_ORDER))
    store("_allocations", of_kind(events, ALLOCATED).where("order_id is not null").select("order_id", "event_time"))

    start, _ = bucket_bounds("order_created_time", m.SUCCESS_BUCKET_MINUTES)
    ordered = pairs.where("order_created_time is not null").groupBy(start.alias("bucket_start"), *_BUCKET[1:])
    ordered = ordered.agg(F.sum("weight").alias(_BUCKET_SUMS[0]), F.count_if("allocated_within_10_min").alias(_BUCKET_SUMS[1]))
    buckets = store("_buckets", _added_up([*before("_buckets"), ordered], _BUCKET, _BUCKET_SUMS))

    seconds = epoch_seconds("allocated_time") - epoch_seconds("order_created_time")
    lags = m.lag_eligible(pairs).groupBy(*_LAG_GROUP, seconds.alias("lag_seconds"), F.col("allocation_lag_minutes").alias("lag_minutes"))
    lags = store("_lags", _added_up([*before("_lags"), lags.agg(F.count("*").alias("pairs"))], _LAG, ("pairs",)))

    tables = {
        **m.split_location_metrics(locations),
        "allocation_success_5m": m.success_from_counts(buckets),
        "allocation_lag": lag_from_counts(lags),
    }
    write_metric_set(spark, root, tables, load_date, state)


def load_messages(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Load ``messages`` day by day, by the UTC date on which they reached the broker.

    Messages are decoded once, and each is loaded once however often it is listed; those without a
    broker time have no day and are left out. Returns each load's tables with their numbers of rows and of changed rows.
    """
    decoded = decode_values(distinct_messages(messages.where("broker_ts is not null")), keep=(*MESSAGE_ID, "broker_ts"))
    path = new_work_dir(spark, "daily-events")
    dated = decoded.select(utc_date("broker_ts").alias("load_date"), *NORMALIZED_EVENT_COLUMNS)
    dated.write.partitionBy("load_date").parquet(path)
    stored = spark.read.parquet(path)
    for row in stored.select("load_date").distinct().orderBy("load_date").collect():  # a row for each day
        load_day(spark, root, stored.where(F.col("load_date") == row["load_date"]).drop("load_date"), row["load_date"])
    return loaded_sets(spark, root)


def metric_table_versions(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored messages day by day; what each day's set of metric tables holds and changes."""
    return load_messages(spark, load_table(spark, root, "event_messages"), new_work_dir(spark, "daily-metrics"))
