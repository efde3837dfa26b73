"""Ledger queries agree with their reference SQL (a recursive replay for allocation)."""

import pytest

from stockflow.operators import ledger as lg
from stockflow.plans import warehouse as w
from tests.compare import assert_same

CASES = [
    ("running_on_hand", lg.RUNNING_ON_HAND_SQL),
    ("allocate_orders", lg.ALLOCATE_ORDERS_SQL),
    ("ledger_final_positions", lg.LEDGER_FINAL_POSITIONS_SQL),
    ("ledger_outcome_events", lg.LEDGER_OUTCOME_EVENTS_SQL),
    ("allocation_decision_audit", lg.ALLOCATION_DECISION_AUDIT_SQL),
    ("positions", lg.POSITIONS_SQL),
    ("snapshot_positions", lg.SNAPSHOT_POSITIONS_SQL),
    ("snapshot_reconciliation", lg.SNAPSHOT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(w, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    assert_same(getattr(w, name)(spark, odd_dir), odd_dir, sql)
