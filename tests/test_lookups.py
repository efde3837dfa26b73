"""Positions at many instants and backorder alternatives against replaying the log; events are made up for the test."""

import datetime as dt
import random

import pytest

from stockflow.operators import lookups
from stockflow.plans import warehouse
from tests.compare import assert_same, spark_rows

FCS = [("A", True), ("B", True), ("C", False), ("D", True), ("E", None)]
SCHEMA = (
    "event_type string, sku_id string, fc_id string, order_id string, qty int, available_qty int, "
    "allocated_qty int, atp_qty int, event_time timestamp"
)


def log(rng, size):
    kinds = ["STOCK_UPDATE", "ALLOCATED", "BACKORDERED", "BACKORDERED", "backordered"]
    few = lambda top: rng.choice([None, *range(top)])
    rows = []
    for i in range(size):
        time = dt.datetime(2026, 3, 2) + dt.timedelta(minutes=30 * rng.randint(0, 60)) if rng.random() > 0.05 else None
        sku = "hot" if rng.random() < 0.5 else f"S{rng.randint(0, 5)}"
        rows.append((rng.choice(kinds), sku, rng.choice("ABCDEX"), f"O{i % 40}", few(4), few(5), few(3), few(5), time))
    return rows + rows[:20]


def plainly(rows):
    active = {fc for fc, on in FCS if on}
    low = lambda v: -1 if v is None else v
    out = []
    for kind, sku, fc, order, qty, *_, time in rows:
        if kind != "BACKORDERED" or time is None or qty is None:
            continue
        latest = {}
        for k, s, f, _, _, available, allocated, atp, t in rows:
            if k != "backordered" and s == sku and f in active - {fc} and t is not None and t <= time:
                latest[f] = max(latest.get(f, ()), (t, low(allocated), low(available), low(atp)))
        able = sorted((-p[3], f) for f, p in latest.items() if p[3] >= qty)
        out.append((order, sku, fc, qty, time, len(able), able[0][1] if able else None, -able[0][0] if able else None))
    return out


@pytest.mark.parametrize("chunk_seconds", [900, 7200, 10**7])
def test_alternatives_equal_a_replay(spark, chunk_seconds):
    rows = log(random.Random(chunk_seconds), 600)
    events = spark.createDataFrame(rows, SCHEMA).repartition(3)
    fcs = spark.createDataFrame(FCS, "fc_id string, is_active boolean")
    found = lookups.backorder_alternatives(events, fcs, chunk_seconds)
    assert sorted(spark_rows(found), key=str) == sorted(plainly(rows), key=str)
    assert lookups.backorder_alternatives(events.limit(0), fcs).count() == 0


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_alternatives_of_skus_split_by_time_equal_a_replay(spark, hot_rows):
    rows = log(random.Random(hot_rows), 600)
    events = spark.createDataFrame(rows, SCHEMA).repartition(3)
    fcs = spark.createDataFrame(FCS, "fc_id string, is_active boolean")
    found = lookups.backorder_alternatives(events, fcs, 7200, hot_rows)
    assert sorted(spark_rows(found), key=str) == sorted(plainly(rows), key=str)


def test_a_moment_is_one_row_however_many_fcs_have_the_sku(spark):
    time = dt.datetime(2026, 3, 2)
    rows = [("STOCK_UPDATE", "S", f"F{i}", None, None, 5, 0, 5, time) for i in range(50)]
    moments = spark.createDataFrame([("S", time)] * 30 + [("other", time)], "sku_id string, asked_at timestamp")
    found = lookups.positions_at(spark.createDataFrame(rows, SCHEMA), moments, "asked_at").collect()
    assert sorted(len(r.positions) for r in found) == [0] + [50] * 30


def test_alternatives_equal_the_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(warehouse.backorder_alternatives(spark, folder), folder, lookups.BACKORDER_ALTERNATIVES_SQL)
