"""Order, quality and dashboard queries agree with their reference SQL."""

import pytest

from stockflow.operators import dashboard as d
from stockflow.operators import orders as o
from stockflow.operators import quality as q
from stockflow.plans import warehouse as w
from tests.compare import assert_same

CASES = [
    ("order_status", o.ORDER_STATUS_SQL),
    ("backorders_later_allocated", o.BACKORDERS_LATER_ALLOCATED_SQL),
    ("unknown_fc_events", q.UNKNOWN_FC_EVENTS_SQL),
    ("region_mismatch_events", q.REGION_MISMATCH_EVENTS_SQL),
    ("duplicate_event_report", q.DUPLICATE_EVENT_REPORT_SQL),
    ("fc_daily_summary", q.FC_DAILY_SUMMARY_SQL),
    ("dashboard_scope", d.DASHBOARD_SCOPE_SQL),
    ("success_kpi", d.SUCCESS_KPI_SQL),
    ("negative_inventory_kpi", d.NEGATIVE_INVENTORY_KPI_SQL),
    ("lag_kpi", d.LAG_KPI_SQL),
    ("success_trend", d.SUCCESS_TREND_SQL),
    ("lag_distribution", d.LAG_DISTRIBUTION_SQL),
    ("fc_kpi_board", d.FC_KPI_BOARD_SQL),
    ("region_kpi_board", d.REGION_KPI_BOARD_SQL),
    ("stock_out_detail", d.STOCK_OUT_DETAIL_SQL),
    ("top_stock_out_skus", d.TOP_STOCK_OUT_SKUS_SQL),
    ("top_backorder_skus", d.TOP_BACKORDER_SKUS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(w, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    assert_same(getattr(w, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("root_fixture", ["sf01", "odd_dir"])
def test_fc_backlog_daily_matches_reference_sql(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    assert_same(w.fc_backlog_daily(spark, root), root, o.FC_BACKLOG_DAILY_SQL)
