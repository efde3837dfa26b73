"""Physical plans keep their pushdowns: filters and column pruning reach the Parquet scan."""

import contextlib
import io

import pytest

from stockflow.operators import dashboard, quality
from stockflow.plans import warehouse as w
from stockflow.schema import EVENT_SCHEMA


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_kind_filter_and_pruning_reach_the_scan(spark, sf01):
    plan = _plan(w.stock_outs(spark, sf01))
    assert "EqualTo(event_type,STOCK_UPDATE)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("reason" not in line and "order_id" not in line for line in read_schema)


def test_windowed_queries_push_a_text_range_on_event_ts(spark, sf01):
    plan = _plan(dashboard.orders_in_window(w.event_log(spark, sf01), w.REPORT_AS_OF, dashboard.DAY))
    assert "GreaterThanOrEqual(event_ts,2026-03-06)" in plan
    assert "LessThan(event_ts,2026-03-10)" in plan
    assert "LessThan(event_ts,2026-03-10)" in _plan(w.success_kpi(spark, sf01))


def test_allocations_outside_the_window_are_never_shuffled(spark, sf01):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200000")  # far below the size of the log
        plans = [_plan(query(spark, sf01)) for query in (w.lag_kpi, w.success_trend, w.lag_distribution)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    for plan in plans:
        steps = plan.split("\n\n")[0]
        # The allocations' scan is the last one listed above the ids that are sent to it.
        before_cut = steps[steps.index("BroadcastHashJoin LeftSemi") :]
        assert before_cut.count("Exchange") == before_cut.count("BroadcastExchange") == 1


def test_positions_push_an_upper_text_bound(spark, sf01):
    assert "LessThan(event_ts,2026-03-10)" in _plan(w.positions(spark, sf01))


def test_allocations_are_not_hinted_for_broadcast(spark, sf01):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(w.order_allocation_pairs(spark, sf01))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastExchange" not in plan
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize("sent", [0, 10])
def test_only_rows_whose_hash_repeats_are_grouped_whole(spark, monkeypatch, sent):
    monkeypatch.setattr(quality, "SENT_HASHES", sent)
    # Made-up events; the two with one text in different columns have the same hash.
    rows = [{"event_type": "A", "qty": 1}] * 3 + [{"event_type": "B"}, {"sku_id": "same"}, {"fc_id": "same"}]
    found = quality.duplicate_event_report(spark.createDataFrame(rows, EVENT_SCHEMA))
    assert [(r.event_type, r.qty, r.copies) for r in found.collect()] == [("A", 1, 3)]
    steps = _plan(found).split("\n\n")[0]
    assert "LeftSemi" in steps[steps.rindex("HashAggregate") :]
