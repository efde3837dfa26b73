"""Inputs that look right at first sight; every line, time and value here is made up for the test."""

from pyspark.sql import functions as F

from stockflow.functions import parse_event_time
from stockflow.operators.spells import stock_out_spells
from stockflow.schema import EVENT_SCHEMA, SNAPSHOT_SCHEMA
from stockflow.operators.events import normalize_events
from stockflow.session import new_work_dir
from stockflow.sources import jsonl, messages, snapshots

GOOD = '{"event_type": "ALLOCATED", "qty": 3, "sku_id": "a"}'
BROKEN = [
    GOOD + " trailing",
    GOOD + GOOD,
    GOOD + "\t" + GOOD,
    GOOD + ",",
    GOOD + "," + GOOD,
    GOOD + "] }",
    GOOD + '],[{"qty":2}',
    GOOD + ',[{"qty":2}',
    GOOD.replace('"', "'"),
    GOOD[:-1],
    "[" + GOOD + "]",
    "5",
    "null",
    "nonsense",
]
FINE = [GOOD, "  " + GOOD + " \t", '{"qty": "n/a", "event_type": "ALLOCATED"}', "{}"]


def test_only_whole_json_objects_are_events(spark):
    rows = [("f", i, text) for i, text in enumerate([*BROKEN, *FINE])]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line_text string")
    kinds = {r["line_no"]: r["event_type"] for r in jsonl.parse_event_lines(lines).collect()}
    n = len(BROKEN)
    assert kinds == {**dict.fromkeys(range(n)), n: "ALLOCATED", n + 1: "ALLOCATED", n + 2: "ALLOCATED", n + 3: None}
    errors = jsonl.event_line_errors(lines).first()
    assert (errors["total_lines"], errors["unparseable_lines"], errors["type_error_lines"]) == (n + 4, n, 1)
    topic = lines.select(
        F.lit(0).alias("kafka_partition"),
        F.col("line_no").alias("kafka_offset"),
        F.col("line_text").cast("binary").alias("message_value"),
    )
    assert messages.decode_values(topic).where("event_type is not null").count() == 3


def test_only_values_that_are_no_integers_are_type_errors(spark):
    fine = ["3", "-7", "null", "3000000000", "99999999999999999999999", " -12345678901234567890 "]
    wrong = ['"7"', "1.5", "true", '"99999999999999999999999"', "[1]"]
    rows = [(f"{kind} {i}", i, f'{{"sku_id": "a", "qty": {value}}}') for kind, values in (("fine", fine), ("wrong", wrong)) for i, value in enumerate(values)]
    found = jsonl.event_line_errors(spark.createDataFrame(rows, "source_file string, line_no long, line_text string")).collect()
    assert {r["source_file"]: r["type_error_lines"] for r in found} == {name: int(name.startswith("wrong")) for name, *_ in rows}


def test_a_time_must_end_where_its_text_ends(spark):
    texts = ["2026-03-04T08:15:00", "2026-03-04T08:15:00\n", "2026-03-04T08:15:00Z\r"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is None for r in frame.select(parse_event_time("t")).collect()] == [False, True, True]


def test_snapshot_csv_keeps_any_text(spark):
    texts = ["a\nb", "a\r\nb", "\\N", "", None, 'say "hi"\\', " padded ", "x,y", "\\"]
    rows = [(t, "2026-03-04T08:15:00Z", "s", "f", t, i, None, 0) for i, t in enumerate(texts)]
    columns = ["inventory_snapshot_id", "event_ts", "sku_id", "fc_id", "region", "available_qty", "allocated_qty", "atp_qty"]
    kinds = ", ".join(f"{c} {'int' if c.endswith('qty') else 'string'}" for c in columns)
    frame = spark.createDataFrame(rows, kinds).select(*SNAPSHOT_SCHEMA.fieldNames())
    path = new_work_dir(spark, "test-csv")
    snapshots.write_snapshots_csv(frame, path)
    back = snapshots.read_snapshots_csv(spark, path)
    assert sorted(map(str, back.collect())) == sorted(map(str, frame.collect()))


def test_spells_open_negative_and_equal_times(spark):
    counts = [(8, 5), (9, 0), (10, -2), (11, 0), (30, 7), (31, 0), (31, 4), (32, 0)]
    rows = [("STOCK_UPDATE", f"2026-03-0{2 + h // 24}T{h % 24:02}:00:00Z", "s", "f", q) for h, q in counts]
    events = spark.createDataFrame(rows, "event_type string, event_ts string, sku_id string, fc_id string, available_qty int")
    for field in EVENT_SCHEMA.fields:
        if field.name not in events.columns:
            events = events.withColumn(field.name, F.lit(None).cast(field.dataType))
    found = stock_out_spells(normalize_events(events)).orderBy("spell_start").collect()
    times = [(r["spell_start"].hour, r["spell_end"] and r["spell_end"].hour, r["zero_reports"]) for r in found]
    assert times == [(9, 6, 2), (7, None, 2)]
