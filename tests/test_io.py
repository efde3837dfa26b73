"""Malformed input, round trips and lookup errors."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.operators.events import normalize_events
from stockflow.operators.ranking import MissingMetricTableError, UnknownMetricError, check_limit
from stockflow.schema import EVENT_COLUMNS
from stockflow.sources import jsonl, messages, snapshots
from stockflow.sources.metric_tables import lookup, read_metric, write_metric_set

# Made-up JSON lines, several of them broken on purpose.
LINES = [
    ("f1", 1, '{"event_type": "STOCK_UPDATE", "event_ts": "2026-04-08T23:30:00-02:00", "sku_id": "S", "available_qty": 3}'),
    ("f1", 2, ""),
    ("f1", 3, "   \t"),
    ("f1", 4, '{"event_type": "ORDER_CREATED", "qty": "n/a", "available_qty": 4, "extra": {"note": "é"}}'),
    ("f1", 5, '{"event_type": "ALLOCATED", "event_ts": "N/A", "qty": "7"'),
    ("f1", 6, "not json at all"),
    ("f1", 7, '  {"qty": 2, "event_ts": "2026-03-04 08:15:00.250", "sku_id": "sku \\u00e9"}  '),
    ("f2", 1, "[1, 2]"),
    ("f2", 2, '{"event_type": "BACKORDERED", "event_ts": "2026-02-30T10:00:00Z", "qty": 1.5}'),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no long, line_text string")


def test_parse_event_lines_tolerates_malformed_input(lines):
    rows = {(r.source_file, r.line_no): r for r in jsonl.parse_event_lines(lines).collect()}
    assert set(rows) == {("f1", 1), ("f1", 4), ("f1", 5), ("f1", 6), ("f1", 7), ("f2", 1), ("f2", 2)}
    first = rows[("f1", 1)]
    assert first.event_time == dt.datetime(2026, 4, 9, 1, 30)
    assert first.event_date == dt.date(2026, 4, 9)
    assert (rows[("f1", 4)].qty, rows[("f1", 4)].available_qty, rows[("f1", 4)].event_type) == (None, 4, "ORDER_CREATED")
    for broken in [("f1", 5), ("f1", 6), ("f2", 1)]:
        assert all(rows[broken][c] is None for c in EVENT_COLUMNS)
    seventh = rows[("f1", 7)]
    assert (seventh.qty, seventh.sku_id) == (2, "sku é")
    assert seventh.event_time == dt.datetime(2026, 3, 4, 8, 15, 0, 250000)
    assert rows[("f2", 2)].event_time is None and rows[("f2", 2)].qty is None


def test_event_line_errors_classifies_each_line_once(lines):
    got = {r.source_file: tuple(r)[1:] for r in jsonl.event_line_errors(lines).collect()}
    # total, blank, unparseable, bad time, wrong integer type
    assert got == {"f1": (7, 2, 2, 1, 1), "f2": (2, 0, 1, 1, 1)}


def test_jsonl_export_round_trips_through_the_reader(spark, sf001):
    events = normalize_events(spark.read.parquet(os.path.join(sf001, "inventory_events.parquet")))
    path = tempfile.mkdtemp(prefix="jsonl-export-")
    jsonl.write_jsonl(jsonl.export_columns(events), path + "/out")
    back = jsonl.read_jsonl(spark, path + "/out")
    assert sorted(map(tuple, back.select(*EVENT_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, events.select(*EVENT_COLUMNS).collect()), key=repr
    )
    line = json.loads(spark.read.text(path + "/out").first().value)
    assert set(line) == set(EVENT_COLUMNS) | {"event_time", "event_date"}


def test_jsonl_files_are_far_smaller_than_their_lines(spark, sf001):
    events = normalize_events(spark.read.parquet(os.path.join(sf001, "inventory_events.parquet")))
    path = tempfile.mkdtemp(prefix="jsonl-size-") + "/out"
    jsonl.write_jsonl(jsonl.export_columns(events), path)
    stored = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path))
    assert stored < sum(len(r.value) for r in spark.read.text(path).collect()) / 5


def test_iso_text_keeps_fractions_only_when_present(spark):
    from stockflow.functions import iso_utc_text

    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 4, 8, 15, 0),), (dt.datetime(2026, 3, 4, 8, 15, 0, 250000),), (None,)], "t timestamp"
    )
    assert [r.s for r in df.select(iso_utc_text("t").alias("s")).collect()] == [
        "2026-03-04T08:15:00Z",
        "2026-03-04T08:15:00.25Z",
        None,
    ]


def test_messages_round_trip_and_keying_rule(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "inventory_events.parquet"))
    encoded = messages.encode_messages(events)
    framed = encoded.withColumn("kafka_partition", F.lit(0)).withColumn(
        "kafka_offset", F.monotonically_increasing_id()
    )
    decoded = messages.decode_event_messages(framed).select(*EVENT_COLUMNS)
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, events.collect()), key=repr)
    assert messages.message_key_mismatch(framed).count() == 0


def test_message_key_mismatch_lists_wrong_and_missing_keys(spark):
    # Made-up topic messages.
    rows = [
        (0, 1, b"o1", b'{"order_id": "o1"}'),
        (0, 2, b"o9", b'{"order_id": "o1"}'),
        (0, 3, None, b'{"order_id": "o2"}'),
        (0, 4, b"x", b"\x00\x01garbled"),
        (0, 5, None, b'{"order_id": ""}'),
        (0, 5, None, b'{"order_id": ""}'),
    ]
    msgs = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, message_key binary, message_value binary")
    got = sorted((r.kafka_offset, r.message_key, r.order_id) for r in messages.message_key_mismatch(msgs).collect())
    assert got == [(2, "o9", "o1"), (3, None, "o2"), (4, "x", None)]


def test_snapshot_csv_keeps_empty_text_and_nulls_apart(spark):
    # Made-up snapshot rows with an empty time, padded text and NULLs.
    rows = [("SNAP-1", "", "S", "FC-01", " padded ", 1, None, 0), ("SNAP-2", None, "S", "FC-01", None, None, 2, 0)]
    df = spark.createDataFrame(rows, snapshots.SNAPSHOT_SCHEMA)
    path = tempfile.mkdtemp(prefix="snapshots-") + "/csv"
    snapshots.write_snapshots_csv(df, path)
    assert sorted(map(tuple, snapshots.read_snapshots_csv(spark, path).collect()), key=repr) == sorted(rows, key=repr)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline().strip()
    assert header.split(",") == list(snapshots.SNAPSHOT_COLUMNS)


def test_snapshot_validation_reports_the_first_problem(spark):
    # Made-up snapshot rows, one per problem.
    rows = [
        ("S1", "2026-03-04T10:00:00Z", "S", "F", "R", 10, 2, 8),
        ("S2", "yesterday", "S", "F", "R", None, 2, 8),
        ("S3", "2026-03-04T10:00:00Z", "S", "F", "R", None, 2, 8),
        ("S4", "2026-03-04T10:00:00Z", "S", "F", "R", -1, 2, 0),
        ("S5", "2026-03-04T10:00:00Z", "S", "F", "R", 10, 2, 9),
    ]
    df = spark.createDataFrame(rows, snapshots.SNAPSHOT_SCHEMA)
    got = {r.inventory_snapshot_id: r.problem for r in snapshots.validate_snapshots(df).collect()}
    assert got == {"S1": None, "S2": "bad_time", "S3": "missing_qty", "S4": "negative", "S5": "atp_formula"}


@pytest.mark.parametrize("bad", [0, 501, -3, "10", 2.5, True, None])
def test_lookup_limit_must_be_an_integer_from_1_to_500(bad):
    with pytest.raises(ValueError):
        check_limit(bad)


def test_lookup_errors_are_distinct(spark):
    root = tempfile.mkdtemp(prefix="metrics-")
    with pytest.raises(UnknownMetricError):
        read_metric(spark, root, "no-such-table")
    with pytest.raises(MissingMetricTableError):
        read_metric(spark, root, "stock-outs")
    with pytest.raises(ValueError):
        lookup(spark, root, "stock-outs", 0)


def test_null_or_garbled_message_values_decode_to_all_null_rows(spark):
    # Made-up topic messages: one good, one NULL value, one garbled frame, one listed twice.
    rows = [
        (0, 1, None, b'{"event_type": "STOCK_UPDATE", "event_ts": "2026-03-04T10:00:00Z", "available_qty": 0}'),
        (0, 2, None, None),
        (1, 7, b"o1", b"\x00\x01garbled frame"),
        (1, 8, b"o2", b'{"event_type": "ORDER_CREATED", "order_id": "o2", "qty": 2}'),
        (1, 8, b"o2", b'{"event_type": "ORDER_CREATED", "order_id": "o2", "qty": 2}'),
    ]
    msgs = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, message_key binary, message_value binary")
    got = {(r.kafka_partition, r.kafka_offset): r for r in messages.decode_event_messages(msgs).collect()}
    assert sorted(got) == [(0, 1), (0, 2), (1, 7), (1, 8)]
    assert got[(0, 1)].event_time == dt.datetime(2026, 3, 4, 10, 0)
    for empty in [(0, 2), (1, 7)]:
        assert all(got[empty][c] is None for c in EVENT_COLUMNS)
    assert (got[(1, 8)].order_id, got[(1, 8)].qty) == ("o2", 2)


def test_metric_tables_switch_together_and_survive_a_failed_run(spark):
    root = tempfile.mkdtemp(prefix="metric-sets-")
    key = "order_sku_id string, order_fc_id string, order_region string"
    outs = spark.createDataFrame([("a", "f", "r", 2, None), ("b", "f", "r", 5, None)], "sku_id string, fc_id string, region string, stock_out_count long, last_stock_out_time timestamp")
    lags = spark.createDataFrame([("a", "f", "r", 1, 2.0, 3.0)], f"{key}, allocated_orders long, avg_lag_minutes double, p95_lag_minutes double")
    first = write_metric_set(spark, root, {"stock_outs": outs, "allocation_lag": lags})
    assert {tuple(r) for r in first.collect()} == {("stock_outs", 2), ("allocation_lag", 1)}
    broken = lags.withColumn("avg_lag_minutes", F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        write_metric_set(spark, root, {"stock_outs": outs.limit(0), "allocation_lag": broken})
    assert [r["sku_id"] for r in lookup(spark, root, "stock-outs").collect()] == ["b", "a"]
    write_metric_set(spark, root, {"stock_outs": outs.limit(0), "allocation_lag": lags})
    assert read_metric(spark, root, "stock-outs").count() == 0 and read_metric(spark, root, "stock-outs", 0).count() == 2
    with pytest.raises(MissingMetricTableError):
        read_metric(spark, root, "backorders")


def test_metric_rows_export_with_iso_utc_times(spark):
    from stockflow.operators.events import to_event_shape

    # Made-up metric rows.
    rows = spark.createDataFrame(
        [("S", dt.datetime(2026, 3, 4, 8, 15, 0, 250000), dt.date(2026, 3, 4), None)],
        "sku_id string, last_time timestamp, day date, note string",
    )
    path = tempfile.mkdtemp(prefix="metric-jsonl-") + "/out"
    jsonl.write_jsonl(rows, path)
    line = json.loads(spark.read.text(path).first().value)
    assert line == {"sku_id": "S", "last_time": "2026-03-04T08:15:00.25Z", "day": "2026-03-04", "note": None}
    shaped = to_event_shape(rows, kind="STOCK_UPDATE", time_col="last_time").first()
    assert (shaped.event_type, shaped.event_ts, shaped.sku_id, shaped.qty) == (
        "STOCK_UPDATE",
        "2026-03-04T08:15:00.25Z",
        "S",
        None,
    )
