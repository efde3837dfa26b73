"""Clean events, days of cover and transfers: hand-worked rows, made up for the test, and the reference SQL."""

import datetime as dt

import pytest

from stockflow.operators import orders, quality, replenishment
from stockflow.operators.events import normalize_events
from stockflow.plans import exports, warehouse
from tests.compare import assert_same

SCHEMA = (
    "event_type string, event_ts string, sku_id string, fc_id string, region string, order_id string, qty int, "
    "available_qty int, allocated_qty int, atp_qty int, inventory_snapshot_id string, reason string"
)
FCS = [("A", "EAST", True), ("B", "WEST", True), ("C", None, True), ("D", "EAST", False)]
AS_OF, NOON = "2026-03-09T00:00:00Z", "2026-03-05T12:00:00Z"


def event(kind, sku="S", fc="A", order=None, qty=None, atp=None, time=NOON, region="r"):
    return (kind, time, sku, fc, region, order, qty, None, None, atp, None, None)


@pytest.fixture(scope="module")
def fcs(spark):
    return spark.createDataFrame(FCS, "fc_id string, region string, is_active boolean")


def test_clean_events(spark, fcs):
    rows = [
        event(" allocated ", " s-ß", "a", " o1"),
        event("ALLOCATED", "S-SS", "A ", "O1", region=None),
        event("ALLOCATED", "x", "C", "  "),
        event("lost", "x", "Z", time="N/A"),
        event("ALLOCATED", "x", "Z", time="N/A"),
        event("ALLOCATED", "x", "Z"),
        event(None),
    ]
    found = quality.clean_events(spark.createDataFrame(rows, SCHEMA), fcs).collect()
    assert sorted(((r["event_type"], r["sku_id"], r["fc_id"], r["region"], r["order_id"], r["problem"]) for r in found), key=str) == sorted(
        [
            ("ALLOCATED", "S-SS", "A", "EAST", "O1", None),
            ("ALLOCATED", "X", "C", None, None, None),
            ("LOST", "X", "Z", None, None, "unknown_kind"),
            ("ALLOCATED", "X", "Z", None, None, "bad_time"),
            ("ALLOCATED", "X", "Z", None, None, "unknown_fc"),
            (None, "S", "A", "EAST", None, "unknown_kind"),
        ],
        key=str,
    )
    assert {r["event_date"] for r in found} == {dt.date(2026, 3, 5), None}


def test_days_of_cover(spark):
    rows = [
        event("ORDER_CREATED", qty=7, atp=3),
        event("ORDER_CREATED", qty=7, atp=3),
        event("ORDER_CREATED", qty=50, time="2026-03-02T00:00:00Z"),  # a week before: outside
        event("STOCK_UPDATE", atp=10, time=AS_OF),
        event("ORDER_CREATED", "negative", qty=1, atp=-4),
        event("ORDER_CREATED", "unknown", qty=1),
        event("ORDER_CREATED", "nothing", qty=0, atp=5),
        event("ORDER_CREATED", "nothing", atp=5),
    ]
    found = replenishment.days_of_cover(normalize_events(spark.createDataFrame(rows, SCHEMA)), AS_OF)
    assert sorted(map(tuple, found.collect())) == [("S", "A", 14, 10, 5.0), ("negative", "A", 1, -4, 0.0), ("unknown", "A", 1, None, None)]


def test_transfers_go_from_the_greatest_surplus_to_the_greatest_shortage(spark, fcs):
    stock = {"A": 10, "B": 4, "C": 0, "D": 99}
    rows = [event("STOCK_UPDATE", "S", fc, atp=atp) for fc, atp in stock.items()]
    rows += [event("ORDER_CREATED", "S", "C", qty=12, atp=0, time=AS_OF), event("ORDER_CREATED", "T", "B", qty=3, atp=0)]
    found = replenishment.stock_transfer_plan(normalize_events(spark.createDataFrame(rows, SCHEMA)), fcs, AS_OF)
    assert sorted(map(tuple, found.collect())) == [("S", "A", "C", 10), ("S", "B", "C", 2)]


def test_forecasts_beat_guessing_and_ignore_the_future(spark, sf01):
    found = warehouse.order_demand_forecast(spark, sf01).collect()
    actual = [r["actual_qty"] for r in found]
    mean = sum(actual) / len(actual)
    error = lambda guesses: sum((g - a) ** 2 for g, a in zip(guesses, actual, strict=True)) / len(actual)
    assert len(found) > 1000 and min(r["forecast_qty"] for r in found) >= 0
    before = warehouse.event_log(spark, sf01).where("event_date < '2026-03-08'")
    last = before.where("event_type = 'ORDER_CREATED' and event_date = '2026-03-07'").groupBy("sku_id", "fc_id").sum("qty").collect()
    last = {(r[0], r[1]): r[2] or 0 for r in last}
    ours = error([r["forecast_qty"] for r in found])
    assert ours < error([mean] * len(found)) and ours < error([last.get((r["sku_id"], r["fc_id"]), 0) for r in found])
    blind = replenishment.order_demand_forecast(before, "2026-03-08").collect()
    assert sorted(r[:3] for r in found) == sorted(r[:3] for r in blind)


def test_skus_ordered_together(spark):
    lines = [("1", "a", "A"), ("1", "b", "B"), ("1", "b", "A"), ("2", "a", "A"), ("2", "b", "B"), ("2", "b", "B"), ("3", "c", "A"), ("4", "a", "A"), ("", "a", "A"), (None, "c", "A"), ("", "c", "A")]
    rows = [event("ORDER_CREATED", sku, fc, order) for order, sku, fc in lines]
    found = orders.skus_ordered_together(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("a", "b", 2, 1, 2 * 4 / (3 * 2))]


def test_plans_equal_the_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(warehouse.days_of_cover(spark, folder), folder, replenishment.DAYS_OF_COVER_SQL)
        assert_same(warehouse.stock_transfer_plan(spark, folder), folder, replenishment.STOCK_TRANSFER_PLAN_SQL)
        assert_same(warehouse.skus_ordered_together(spark, folder), folder, orders.SKUS_ORDERED_TOGETHER_SQL)
        assert_same(exports.clean_event_log(spark, folder), folder, quality.CLEAN_EVENTS_SQL)
