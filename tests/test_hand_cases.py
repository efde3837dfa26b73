"""Hand-worked cases for the metric boundaries and the ledger rules."""

import datetime as dt

import pytest

from stockflow.operators import ledger as lg
from stockflow.operators import orders
from stockflow.operators.events import normalize_events
from stockflow.schema import EVENT_SCHEMA

T = dt.datetime


def _ts(h, mi, s=0):
    return f"2026-01-01T{h:02d}:{mi:02d}:{s:02d}Z"


# Made-up events at one FC, built to sit on each rule's boundary.
METRIC_ROWS = [
    ("ORDER_CREATED", _ts(10, 0), "A", "o1", 2, 10, 0, 10),
    ("ALLOCATED", _ts(10, 10), "A", "o1", 2, 10, 2, 8),
    ("ORDER_CREATED", _ts(10, 4, 59), "A", "o2", 8, 10, 2, 8),
    ("ALLOCATED", _ts(10, 15), "A", "o2", 8, 10, 10, 0),
    ("ORDER_CREATED", _ts(10, 5), "A", "o3", 1, 10, 0, 10),
    ("ALLOCATED", _ts(10, 6), "A", "o3", 1, 10, 1, 9),
    ("ALLOCATED", _ts(10, 8), "A", "o3", 1, 10, 1, 9),
    ("ORDER_CREATED", _ts(10, 6), "A", "o4", 1, 10, 0, 10),
    ("ALLOCATED", _ts(10, 5, 30), "A", "o4", 1, 10, 1, 9),
    ("ORDER_CREATED", _ts(10, 7), "B", "o5", 4, 3, 0, 3),
    ("BACKORDERED", _ts(10, 8), "B", "o5", 4, 3, 0, 3),
    ("BACKORDERED", _ts(10, 9), "B", "o5", None, 3, 0, 3),
    ("ORDER_CREATED", _ts(10, 9), "B", "o6", 5, 3, 0, 3),
    ("ALLOCATED", _ts(10, 9), "B", "o6", 5, 3, 5, 0),
    ("STOCK_UPDATE", _ts(10, 20), "B", None, None, 0, 5, 0),
    ("STOCK_UPDATE", _ts(10, 21), "B", None, None, 0, 6, 0),
    ("STOCK_UPDATE", _ts(10, 22), "B", None, None, -1, 0, 0),
    ("INVENTORY_ADJUSTMENT", _ts(10, 23), "C", None, -4, 0, 0, 0),
    ("STOCK_UPDATE", _ts(10, 24), "C", None, None, None, 7, None),
]


def _events(spark, rows):
    full = [
        (kind, ts, sku, "FC-01", "US-WEST", order, qty, av, al, atp, None, None)
        for kind, ts, sku, order, qty, av, al, atp in rows
    ]
    return normalize_events(spark.createDataFrame(full, EVENT_SCHEMA))


@pytest.fixture(scope="module")
def metric_events(spark):
    return _events(spark, METRIC_ROWS)


def test_rates_round_half_up_exactly(spark):
    from stockflow.functions import half_up_mean_minutes, half_up_rate

    df = spark.createDataFrame([(1, 8), (1, 32), (0, 0), (2, 3)], "h long, n long")
    got = [r.r for r in df.select(half_up_rate("h", "n").alias("r")).collect()]
    assert got == [12.5, 3.13, None, 66.67]
    means = spark.createDataFrame([(-30, 1), (1411, 5), (-3, 4), (0, 0)], "s long, n long")
    got = [r.m for r in means.select(half_up_mean_minutes("s", "n").alias("m")).collect()]
    assert got == [-0.5, 4.7, -0.01, None]


# Made-up ledger movements for one SKU at one FC, opening at 5 on hand.
LEDGER_ROWS = [
    ("ORDER_CREATED", _ts(9, 1), "K", "l1", 4, 99, 99, 99),
    ("ORDER_CREATED", _ts(9, 2), "K", "l2", 3, 99, 99, 99),
    ("ORDER_CREATED", _ts(9, 3), "K", "l3", 1, 99, 99, 99),
    ("INVENTORY_ADJUSTMENT", _ts(9, 4), "K", None, -7, 99, 99, 99),
    ("INVENTORY_ADJUSTMENT", _ts(9, 5), "K", None, 10, 99, 99, 99),
    ("ORDER_CREATED", _ts(9, 6), "K", "l4", 3, 99, 99, 99),
    ("STOCK_UPDATE", _ts(9, 7), "K", None, None, 0, 99, 99),
    ("ALLOCATED", _ts(9, 8), "K", "l2", 3, 99, 99, 99),
]


@pytest.fixture(scope="module")
def ledger_inputs(spark):
    opening = spark.createDataFrame(
        [("K", "FC-01", 5, 0, T(2026, 1, 1))],
        "sku_id string, fc_id string, available_qty int, allocated_qty int, as_of timestamp",
    )
    return _events(spark, LEDGER_ROWS), opening


def test_allocation_is_all_or_nothing_and_never_retried(ledger_inputs):
    events, opening = ledger_inputs
    rows = lg.allocate_orders(events, opening).orderBy("order_time").collect()
    got = [(r.order_id, r.decision, r.available_after, r.allocated_after, r.atp_after) for r in rows]
    assert got == [
        ("l1", "ALLOCATED", 5, 4, 1),
        ("l2", "BACKORDERED", 5, 4, 1),
        ("l3", "ALLOCATED", 5, 5, 0),
        ("l4", "ALLOCATED", 8, 8, 0),
    ]


def test_final_position_keeps_reservations_after_a_count(ledger_inputs):
    events, opening = ledger_inputs
    (row,) = lg.ledger_final_positions(events, opening).collect()
    assert (row.available_qty, row.allocated_qty, row.atp_qty) == (0, 8, 0)
    assert (row.orders_allocated, row.orders_backordered) == (3, 1)


def test_on_hand_has_no_floor_and_counts_reset_it(ledger_inputs):
    events, opening = ledger_inputs
    rows = lg.running_on_hand(events, opening).orderBy("event_time").collect()
    assert [r.on_hand_after for r in rows] == [-2, 8, 0]


def _brute_force_levels(rows, opening):
    """On-hand after each movement, replayed one row at a time."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1]), []).append(r)
    for key, items in by_key.items():
        level = opening.get(key, 0)
        items.sort(key=lambda r: (r[2], r[3], (r[4] is not None, r[4] or 0), (r[5] is not None, r[5] or 0)))
        for sku, fc, t, kind, qty, avail in items:
            if kind == "INVENTORY_ADJUSTMENT":
                level += qty or 0
            elif avail is not None:
                level = avail
            out.append((sku, fc, t, kind, qty, avail, level))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunk_seconds", [60, 600, 3600, 10**9])
def test_chunked_scan_equals_row_by_row_replay(spark, chunk_seconds):
    import random

    rng = random.Random(7)
    rows = []
    base = T(2026, 3, 2)
    for i in range(600):
        sku = f"S{rng.randrange(3)}"
        t = base + dt.timedelta(seconds=rng.randrange(4 * 3600))
        if rng.random() < 0.25:
            kind, qty, avail = "STOCK_UPDATE", None, rng.choice([None, 0, 5, 40])
        else:
            kind, qty, avail = "INVENTORY_ADJUSTMENT", rng.choice([None, -8, -1, 3, 12]), 7
        rows.append((sku, "FC-01", t, kind, qty, avail))
        if rng.random() < 0.1:
            rows.append(rows[-1])  # an exact repeat
    events = spark.createDataFrame(
        [(k, t.strftime("%Y-%m-%dT%H:%M:%SZ"), s, f, "R", None, q, a, 0, 0, None, None) for s, f, t, k, q, a in rows],
        EVENT_SCHEMA,
    )
    opening = spark.createDataFrame(
        [("S0", "FC-01", 20, 0, base), ("S1", "FC-01", -3, 2, base)],
        "sku_id string, fc_id string, available_qty int, allocated_qty int, as_of timestamp",
    )
    got = lg.running_on_hand(normalize_events(events), opening, chunk_seconds=chunk_seconds).collect()
    got = sorted((tuple(r) for r in got), key=repr)
    assert got == _brute_force_levels(rows, {("S0", "FC-01"): 20, ("S1", "FC-01"): -3})


def _brute_force_ledger(moves, opening):
    """Decisions and final positions, replaying each key's movements one at a time."""
    by_key = {}
    for m_ in moves:
        by_key.setdefault((m_["sku"], m_["fc"]), []).append(m_)
    for key in opening:
        by_key.setdefault(key, [])

    def nulls_first(v):
        return (v is not None, v if v is not None else 0)

    decisions, finals = [], []
    for key, items in by_key.items():
        avail, alloc = opening.get(key, (0, 0))
        n_alloc = n_back = 0
        items.sort(key=lambda r: (r["t"], r["kind"], nulls_first(r["order"]), nulls_first(r["qty"]), nulls_first(r["avail"])))
        for r in items:
            if r["kind"] == "ORDER_CREATED":
                if r["qty"] is not None and r["qty"] <= max(avail - alloc, 0):
                    alloc += r["qty"]
                    n_alloc += 1
                    decision = "ALLOCATED"
                else:
                    n_back += 1
                    decision = "BACKORDERED"
                decisions.append((r["order"], key[0], key[1], r["qty"], decision, avail, alloc, max(avail - alloc, 0)))
            elif r["kind"] == "INVENTORY_ADJUSTMENT":
                avail += r["qty"] or 0
            elif r["avail"] is not None:
                avail = r["avail"]
        finals.append((key[0], key[1], avail, alloc, max(avail - alloc, 0), n_alloc, n_back))
    return sorted(decisions, key=repr), sorted(finals, key=repr)


def test_allocation_fold_equals_row_by_row_replay(spark):
    import random

    rng = random.Random(3)
    base = T(2026, 3, 2)
    moves = []
    for i in range(1500):
        kind = rng.choice(["ORDER_CREATED"] * 5 + ["INVENTORY_ADJUSTMENT", "STOCK_UPDATE"])
        row = {
            "sku": f"S{rng.randrange(4)}",
            "fc": rng.choice(["FC-01", "FC-02"]),
            "t": base + dt.timedelta(minutes=rng.randrange(600)),
            "kind": kind,
            "order": f"o{rng.randrange(800)}" if kind == "ORDER_CREATED" and rng.random() > 0.05 else None,
            "qty": rng.choice([None, 0, 1, 2, 3, 5, 8]) if kind == "ORDER_CREATED" else rng.choice([None, -6, -1, 4, 9]),
            "avail": rng.choice([None, 0, 3, 12, 30]) if kind == "STOCK_UPDATE" else 7,
        }
        if kind == "STOCK_UPDATE":
            row["qty"] = None
        moves.append(row)
        if rng.random() < 0.05:
            moves.append(dict(row))  # an exact repeat
    opening = {("S0", "FC-01"): (10, 2), ("S1", "FC-02"): (0, 0), ("S9", "FC-01"): (5, 1)}
    events = spark.createDataFrame(
        [
            (r["kind"], r["t"].strftime("%Y-%m-%dT%H:%M:%SZ"), r["sku"], r["fc"], "R", r["order"], r["qty"], r["avail"], 0, 0, None, None)
            for r in moves
        ],
        EVENT_SCHEMA,
    )
    opening_df = spark.createDataFrame(
        [(k[0], k[1], v[0], v[1], base) for k, v in opening.items()],
        "sku_id string, fc_id string, available_qty int, allocated_qty int, as_of timestamp",
    )
    ev = normalize_events(events)
    got_decisions = sorted(
        (
            (r.order_id, r.sku_id, r.fc_id, r.qty, r.decision, r.available_after, r.allocated_after, r.atp_after)
            for r in lg.allocate_orders(ev, opening_df).collect()
        ),
        key=repr,
    )
    got_finals = sorted((tuple(r) for r in lg.ledger_final_positions(ev, opening_df).collect()), key=repr)
    want_decisions, want_finals = _brute_force_ledger(moves, opening)
    assert got_decisions == want_decisions
    assert got_finals == want_finals


def test_backlog_has_a_row_for_each_day_with_moves(spark):
    # Made-up lines: two opened on the 1st, one cleared on the 3rd, and one with a mistyped year.
    rows = [
        ("ORDER_CREATED", "2026-01-01T10:00:00Z", "A", "o1", 1, 0, 0, 0),
        ("ORDER_CREATED", "2026-01-01T11:00:00Z", "A", "o2", 1, 0, 0, 0),
        ("ORDER_CREATED", "2026-01-01T12:00:00Z", "A", "o3", 1, 1, 0, 1),
        ("ALLOCATED", "2026-01-01T12:01:00Z", "A", "o3", 1, 1, 1, 0),
        ("ALLOCATED", "2026-01-03T09:00:00Z", "A", "o1", 1, 1, 1, 0),
        ("ORDER_CREATED", "2206-01-01T10:00:00Z", "A", "o4", 1, 0, 0, 0),
    ]
    found = orders.fc_backlog_daily(_events(spark, rows)).orderBy("day").collect()
    assert [(str(r.day), r.opened, r.cleared, r.open_at_end) for r in found] == [
        ("2026-01-01", 3, 0, 2),
        ("2026-01-03", 0, 1, 1),
        ("2206-01-01", 1, 0, 2),
    ]
    assert orders.fc_backlog_daily(_events(spark, rows).limit(0)).count() == 0
