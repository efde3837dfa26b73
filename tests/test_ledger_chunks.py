"""Settling a ledger in chunks decides as the fold does; movements are made up for the test."""

import datetime as dt
import random

import pytest

from stockflow.operators import ledger
from stockflow.plans import warehouse
from stockflow.session import load_table
from tests.compare import spark_rows

SCHEMA = "event_type string, sku_id string, fc_id string, order_id string, qty int, available_qty int, event_time timestamp"
COLUMNS = ["row_kind", "order_id", "sku_id", "fc_id", "order_micros", "qty", "decision", "available_after", "allocated_after", "atp_after"]


def movements(seed, size):
    rng = random.Random(seed)
    kinds = ["ORDER_CREATED"] * 6 + ["INVENTORY_ADJUSTMENT"] * 3 + ["STOCK_UPDATE", "ALLOCATED"]
    for i in range(size):
        time = dt.datetime(2026, 3, 2) + dt.timedelta(minutes=rng.randint(0, 900)) if rng.random() > 0.03 else None
        kind, qty = rng.choice(kinds), rng.choice([None, -3, -1, 0, 1, 1, 2, 3, 5, 8, 30])
        yield kind, rng.choice("st"), "F", f"O{i % 50}", qty, rng.choice([None, 0, 5, 20, 60, 400]), time


def both_kinds(df):
    orders = spark_rows(df.where("row_kind = 'ORDER'").select(*COLUMNS))
    return orders, spark_rows(df.where("row_kind = 'FINAL'").select(*COLUMNS, "orders_allocated", "orders_backordered"))


@pytest.mark.parametrize("seed, rounds, chunk_seconds", [(1, 0, 3600), (2, 1, 600), (3, 3, 7200), (4, 3, 10**7)])
def test_chunks_decide_as_the_fold_does(spark, seed, rounds, chunk_seconds):
    events = spark.createDataFrame(list(movements(seed, 1500)), SCHEMA).repartition(3)
    opening = spark.createDataFrame([("s", "F", 40, 12), ("u", "F", 5, 0)], "sku_id string, fc_id string, available_qty int, allocated_qty int")
    folded = both_kinds(ledger.fold_ledger(events, opening).where("sku_id != 'u'"))
    assert both_kinds(ledger.replay_in_chunks(events, opening, chunk_seconds, rounds)) == folded
    assert {r[6] for r in folded[0]} == {"ALLOCATED", "BACKORDERED"}


def test_few_orders_are_left_to_the_fold(spark, sf001, monkeypatch):
    events, opening = warehouse.event_log(spark, sf001), load_table(spark, sf001, "opening_positions")
    whole = both_kinds(ledger.replay_ledger(events, opening))
    assert both_kinds(ledger.replay_ledger(events, opening, hot_movements=20)) == whole
    seen = spark.sparkContext.accumulator(0)
    fold = ledger._fold_open_orders

    def counted(batches):
        def each():
            for pdf in batches:
                seen.add(len(pdf))
                yield pdf

        yield from fold(each())

    monkeypatch.setattr(ledger, "_fold_open_orders", counted)
    assert both_kinds(ledger.replay_in_chunks(events, opening))[0] == whole[0]
    assert seen.value < len(whole[0]) / 4
