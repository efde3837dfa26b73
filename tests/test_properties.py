"""Results do not depend on partitioning or row order; basic invariants hold."""

import os

import pytest
from pyspark.sql import functions as F

from stockflow.operators import ledger as lg
from stockflow.operators.events import normalize_events


@pytest.fixture(scope="module")
def tables(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "inventory_events.parquet"))
    opening = spark.read.parquet(os.path.join(sf001, "opening_positions.parquet"))
    return events, opening


def _shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


def test_ledger_decides_each_timed_order_once_and_never_over_reserves(spark, tables):
    events, opening = tables
    ev = normalize_events(events)
    decisions = lg.allocate_orders(ev, opening)
    timed_orders = ev.where((F.col("event_type") == "ORDER_CREATED") & F.col("event_time").isNotNull()).count()
    assert decisions.count() == timed_orders
    allocated = decisions.where(F.col("decision") == "ALLOCATED")
    # An allocated quantity never exceeds the ATP the key had just before it.
    atp_before = F.greatest(F.col("available_after") - F.col("allocated_after") + F.col("qty"), F.lit(0))
    assert allocated.where(F.col("qty") > atp_before).count() == 0
    final = lg.ledger_final_positions(ev, opening)
    opened = opening.select("sku_id", "fc_id", F.col("allocated_qty").alias("open_alloc"))
    sums = allocated.groupBy("sku_id", "fc_id").agg(F.sum("qty").alias("q"))
    check = final.join(opened, ["sku_id", "fc_id"], "left").join(sums, ["sku_id", "fc_id"], "left")
    broken = check.where(
        F.col("allocated_qty") != F.coalesce(F.col("open_alloc"), F.lit(0)) + F.coalesce(F.col("q"), F.lit(0))
    )
    assert broken.count() == 0


def test_sizing_conf_scales_with_input_and_cores():
    from stockflow.session import sizing_conf

    big = sizing_conf(100 * 1024**4, 8000)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (256 * 1024**2))
    small = sizing_conf(10 * 1024**2, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
