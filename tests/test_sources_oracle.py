"""Parsing, decoding, export and lookup queries agree with their reference SQL."""

import pytest

from stockflow.plans import exports as x
from stockflow.plans import warehouse as w
from stockflow.sources import jsonl, messages, snapshots
from tests.compare import assert_same

CASES = [
    (w.parse_event_lines, jsonl.PARSE_EVENT_LINES_SQL),
    (w.event_line_errors, jsonl.EVENT_LINE_ERRORS_SQL),
    (w.decode_event_messages, messages.DECODE_EVENT_MESSAGES_SQL),
    (w.message_key_mismatch, messages.MESSAGE_KEY_MISMATCH_SQL),
    (w.late_message_report, messages.LATE_MESSAGE_REPORT_SQL),
    (x.snapshot_csv_export, snapshots.SNAPSHOT_CSV_EXPORT_SQL),
    (x.snapshot_load_validation, snapshots.SNAPSHOT_LOAD_VALIDATION_SQL),
    (x.top_stock_outs, x.TOP_STOCK_OUTS_SQL),
    (x.top_backorders, x.TOP_BACKORDERS_SQL),
    (x.top_inventory_accuracy, x.TOP_INVENTORY_ACCURACY_SQL),
    (x.top_allocation_success, x.TOP_ALLOCATION_SUCCESS_SQL),
    (x.top_allocation_lag, x.TOP_ALLOCATION_LAG_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_odd_rows_match_reference_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
