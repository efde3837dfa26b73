"""Late-allocation risk: better than the base rate, and blind to what comes later. Some events are made up for the test."""

import math

from pyspark.sql import functions as F

from stockflow.operators import risk
from stockflow.operators.events import normalize_events
from stockflow.plans import warehouse
from stockflow.session import load_table

CUTOFF = "2026-03-08T00:00:00Z"


def test_scores_beat_the_base_rate(spark, sf001, sf01):
    for folder in (sf001, sf01):
        rows = warehouse.late_allocation_risk(spark, folder).collect()
        lines = risk.line_features(warehouse.event_log(spark, folder))
        learned = lines.where("order_created_time < timestamp'2026-03-07 23:50:00'")
        base = learned.agg(F.avg(F.col("late").cast("int"))).first()[0]
        loss = lambda p, late: -math.log(p if late else 1 - p)
        assert len(rows) == lines.where("order_created_time >= timestamp'2026-03-08'").count() > 0
        assert all(0 < r["late_probability"] < 1 for r in rows)
        ours = sum(loss(r["late_probability"], r["late"]) for r in rows) / len(rows)
        assert ours < 0.8 * sum(loss(base, r["late"]) for r in rows) / len(rows)


def test_later_events_change_no_score(spark, sf001):
    events = load_table(spark, sf001, "inventory_events")
    moment = "2026-03-08T12:00:00Z"
    scores = lambda log: {
        tuple(r)
        for r in risk.late_allocation_risk(normalize_events(log), CUTOFF)
        .where(F.col("order_created_time") <= F.lit(moment).cast("timestamp"))
        .select("order_id", "order_sku_id", "order_fc_id", "order_created_time", "late_probability")
        .collect()
    }
    early = F.coalesce(F.col("event_time") <= F.lit(moment).cast("timestamp"), F.lit(True))
    kept = normalize_events(events).where(early).select(*events.columns)
    later = kept.where("event_type = 'ORDER_CREATED'").limit(500)
    invented = later.withColumn("event_ts", F.lit("2026-03-08T12:00:01Z")).withColumn("atp_qty", F.lit(0))
    invented = invented.union(invented.withColumn("event_type", F.lit("ALLOCATED")))
    assert len(scores(events)) > 20
    assert scores(events) == scores(kept.union(invented))


def test_few_lines_and_missing_values(spark):
    schema = "event_type string, event_ts string, sku_id string, fc_id string, region string, order_id string, qty int, atp_qty int"
    line = lambda time, order, qty=1, atp=None: ("ORDER_CREATED", time, "S", "F", "R", order, qty, atp)
    log = lambda *rows: normalize_events(spark.createDataFrame(list(rows), schema))
    alone = risk.late_allocation_risk(log(line("2026-03-08T00:00:00Z", None, None), line("N/A", "x")), CUTOFF).collect()
    assert [(r["late"], r["late_probability"]) for r in alone] == [(True, 0.5)]
    # The line ten minutes before the cutoff isn't settled by then and teaches nothing.
    rows = [line("2026-03-07T23:50:00Z", "a"), line("2026-03-08T01:00:00Z", "b", 1, 5)]
    assert [r["late_probability"] for r in risk.late_allocation_risk(log(*rows), CUTOFF).collect()] == [0.5]
