"""The inventory ledger: replaying stock movements and orders per SKU and FC.

Two rules drive it:

* On-hand moves by signed adjustments (no floor) and is reset by stock counts.
  This is a prefix scan, so it runs as window functions. The scan is split by
  (key, time chunk): each chunk is scanned independently, chunk summaries are
  scanned per key (a table of keys x chunks), and the carried-in level is
  joined back. A SKU/FC that holds a large share of all rows is therefore
  spread over many tasks instead of one.
* Allocation is all or nothing in time order: an order is allocated when its
  quantity fits the available-to-promise left by earlier decisions, and a
  refused order changes nothing. Each decision depends on all earlier ones, so
  this is a sequential fold per key. It runs in ``mapInPandas`` over rows
  hash-partitioned by key and sorted within partitions, holding only the
  current key's position in memory; keys are processed in parallel.
* A key with very many movements would keep one task busy for long. Most of its
  decisions don't hang on the others, though: an order that fits even if all open
  ones before it are filled is filled, and one that doesn't fit even if none is
  is refused. Such orders are settled by sums over chunks of time, in a few rounds
  that each narrow the bounds of the rest, and only what is still open is folded.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import epoch_seconds, instant, iso_utc_text, parse_event_time, text_time_prefilter
from stockflow.operators.events import EVENTS_CTE, event_time_sql, of_kind, to_event_shape
from stockflow.schema import (
    ALLOCATED,
    BACKORDERED,
    EVENT_KINDS,
    INSUFFICIENT_ATP,
    INVENTORY_ADJUSTMENT,
    ORDER_CREATED,
    POSITION_KEY,
    STOCK_UPDATE,
)
from stockflow.session import materialize

# The allocation fold runs in Python workers, which may not have this package
# installed; ship this module's code with the task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Length of one scan chunk, in seconds of event time.
CHUNK_SECONDS = 3600
# Keys with more movements than this are settled in chunks before the fold.
HOT_MOVEMENTS = 1_000_000

_KEY = list(POSITION_KEY)


def _opening(opening_positions: DataFrame) -> DataFrame:
    return opening_positions.select(
        *_KEY,
        F.col("available_qty").cast("long").alias("open_available"),
        F.col("allocated_qty").cast("long").alias("open_allocated"),
    ).dropDuplicates(_KEY)


# ---------------------------------------------------------------------------
# On-hand scan
# ---------------------------------------------------------------------------


def _scan_order(probe_first: bool = False) -> list[Column]:
    cols = [F.col("event_time").asc_nulls_first()]
    if probe_first:
        cols.append(F.col("_probe").asc())
    return cols + [
        F.col("event_type").asc_nulls_first(),
        F.col("qty").asc_nulls_first(),
        F.col("available_qty").asc_nulls_first(),
    ]


def _levels(rows: DataFrame, opening: DataFrame, order: list[Column], chunk_seconds: int) -> DataFrame:
    """On-hand after each row of ``rows`` (columns: key, event_time, ``_adj``, ``_reset``).

    ``_adj`` is the signed change a row applies and ``_reset`` the level it sets
    (NULL when it sets none). The result adds ``on_hand_after``.
    """
    chunk = F.floor(epoch_seconds("event_time") / F.lit(chunk_seconds)).cast("long")
    rows = rows.withColumn("_chunk", chunk)
    within = Window.partitionBy(*_KEY, "_chunk").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        rows.withColumn("_seq", F.row_number().over(within))
        .withColumn("_cum", F.sum("_adj").over(upto))
        .withColumn("_rst_level", F.last("_reset", ignorenulls=True).over(upto))
        .withColumn(
            "_rst_cum", F.last(F.when(F.col("_reset").isNotNull(), F.col("_cum")), ignorenulls=True).over(upto)
        )
        .withColumn(
            "_local",
            F.when(
                F.col("_rst_level").isNotNull(),
                F.col("_rst_level") + F.col("_cum") - F.col("_rst_cum"),
            ),
        )
    )
    # The chunk scan feeds both the rows and the chunk summaries; materialize
    # it once in the shared checkpoint folder rather than scanning twice.
    local = materialize(local)
    # One summary row per (key, chunk): the state at the chunk's last row.
    last = F.max_by(F.struct("_local", "_cum"), F.col("_seq"))
    summary = local.groupBy(*_KEY, "_chunk").agg(last.alias("_end"))
    summary = summary.select(
        *_KEY,
        "_chunk",
        F.col("_end._local").isNotNull().alias("_has_reset"),
        F.coalesce(F.col("_end._local"), F.col("_end._cum")).alias("_end_value"),
    )
    # Carry-in per chunk: the level after the previous chunk, from the opening balance.
    before = Window.partitionBy(*_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    delta = F.when(F.col("_has_reset"), F.lit(0)).otherwise(F.col("_end_value"))
    carry = (
        summary.withColumn("_delta_cum", F.sum(delta).over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_rst_end", F.last(F.when(F.col("_has_reset"), F.col("_end_value")), True).over(before))
        .withColumn(
            "_rst_delta", F.last(F.when(F.col("_has_reset"), F.col("_delta_cum")), True).over(before)
        )
        .withColumn("_prior_delta", F.coalesce(F.sum(delta).over(before), F.lit(0)))
        .join(opening.select(*_KEY, "open_available"), _KEY, "left")
        .select(
            *_KEY,
            "_chunk",
            F.when(
                F.col("_rst_end").isNotNull(),
                F.col("_rst_end") + F.col("_prior_delta") - F.col("_rst_delta"),
            )
            .otherwise(F.coalesce(F.col("open_available"), F.lit(0)) + F.col("_prior_delta"))
            .alias("_carry_in"),
        )
    )
    joined = local.join(carry, [*_KEY, "_chunk"], "inner")
    level = F.coalesce(F.col("_local"), F.col("_carry_in") + F.col("_cum"))
    return joined.withColumn("on_hand_after", level.cast("long"))


def _on_hand_movements(events: DataFrame) -> DataFrame:
    kind = F.col("event_type")
    return (
        of_kind(events, INVENTORY_ADJUSTMENT, STOCK_UPDATE)
        .where(F.col("event_time").isNotNull())
        .select(*_KEY, "event_time", "event_type", "qty", "available_qty")
        .withColumn(
            "_adj",
            F.when(kind == INVENTORY_ADJUSTMENT, F.coalesce(F.col("qty").cast("long"), F.lit(0))).otherwise(
                F.lit(0).cast("long")
            ),
        )
        .withColumn(
            "_reset", F.when(kind == STOCK_UPDATE, F.col("available_qty").cast("long"))
        )
    )


def running_on_hand(
    events: DataFrame, opening_positions: DataFrame, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """On-hand level after each adjustment and stock count, per SKU and FC.

    Opens at the opening balance (0 without one); an adjustment adds its
    quantity (NULL as 0) with no floor; a stock count sets the level (a NULL
    count leaves it). Rows are processed by (event_time, event_type, qty,
    available_qty), NULLs first.
    """
    moves = _on_hand_movements(events)
    levels = _levels(moves, _opening(opening_positions), _scan_order(), chunk_seconds)
    return levels.select(
        *_KEY, "event_time", "event_type", "qty", "available_qty", "on_hand_after"
    )


def snapshot_reconciliation(
    snapshots: DataFrame,
    events: DataFrame,
    opening_positions: DataFrame,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Each timed snapshot row with the on-hand level the ledger implies at its instant.

    Snapshots enter the scan as probe rows that change nothing and sort after
    every movement at the same instant (an as-of lookup written as one scan),
    so each reads the level after the last movement at or before its time.
    """
    moves = _on_hand_movements(events).withColumn("_probe", F.lit(0))
    probes = snapshots.select(
        *_KEY,
        parse_event_time("event_ts").alias("event_time"),
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("int").alias("qty"),
        F.col("available_qty"),
        F.lit(0).cast("long").alias("_adj"),
        F.lit(None).cast("long").alias("_reset"),
        F.lit(1).alias("_probe"),
        F.col("inventory_snapshot_id"),
    ).where(F.col("event_time").isNotNull())
    moves = moves.withColumn("inventory_snapshot_id", F.lit(None).cast("string"))
    levels = _levels(
        moves.unionByName(probes), _opening(opening_positions), _scan_order(probe_first=True), chunk_seconds
    )
    return levels.where(F.col("_probe") == 1).select(
        "inventory_snapshot_id",
        *_KEY,
        F.col("event_time").alias("snapshot_time"),
        "available_qty",
        F.col("on_hand_after").alias("ledger_on_hand"),
        (F.col("available_qty").cast("long") - F.col("on_hand_after")).alias("difference"),
    )


# ---------------------------------------------------------------------------
# Allocation fold
# ---------------------------------------------------------------------------

_OPEN, _ORDER, _ADJUST, _COUNT = 0, 1, 2, 3

DECISION_SCHEMA = (
    "row_kind string, order_id string, sku_id string, fc_id string, order_micros long, qty int, "
    "decision string, available_after long, allocated_after long, atp_after long, "
    "orders_allocated long, orders_backordered long"
)


def _fold_positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay sorted movements; emit one row per order and one final row per key."""
    key = None
    avail = alloc = n_alloc = n_back = 0
    out: dict[str, list] = {c: [] for c in _FOLD_OUTPUT}

    def emit(kind, order_id, k, micros, qty, decision):
        out["row_kind"].append(kind)
        out["order_id"].append(order_id)
        out["sku_id"].append(k[0])
        out["fc_id"].append(k[1])
        out["order_micros"].append(micros)
        out["qty"].append(qty)
        out["decision"].append(decision)
        out["available_after"].append(avail)
        out["allocated_after"].append(alloc)
        out["atp_after"].append(max(avail - alloc, 0))
        out["orders_allocated"].append(n_alloc)
        out["orders_backordered"].append(n_back)

    for pdf in batches:
        skus = pdf["sku_id"].tolist()
        fcs = pdf["fc_id"].tolist()
        kinds = pdf["_kind"].tolist()
        qtys = pdf["_qty"].tolist()
        qty_null = pdf["_qty_null"].tolist()
        levels = pdf["_level"].tolist()
        level_null = pdf["_level_null"].tolist()
        opens = pdf["_open_alloc"].tolist()
        micros = pdf["_micros"].tolist()
        orders = pdf["order_id"].tolist()
        for i in range(len(kinds)):
            k = (skus[i], fcs[i])
            if k != key:
                if key is not None:
                    emit("FINAL", None, key, None, None, None)
                key = k
                avail = alloc = n_alloc = n_back = 0
            kind = kinds[i]
            if kind == _OPEN:
                avail = levels[i]
                alloc = opens[i]
            elif kind == _ORDER:
                q = None if qty_null[i] else qtys[i]
                if q is not None and q <= max(avail - alloc, 0):
                    alloc += q
                    n_alloc += 1
                    decision = ALLOCATED
                else:
                    n_back += 1
                    decision = BACKORDERED
                emit("ORDER", orders[i], k, micros[i], q, decision)
            elif kind == _ADJUST:
                avail += 0 if qty_null[i] else qtys[i]
            elif kind == _COUNT and not level_null[i]:
                avail = levels[i]
        if len(out["row_kind"]) >= 8192:
            yield pd.DataFrame(out, columns=_FOLD_OUTPUT)
            out = {c: [] for c in _FOLD_OUTPUT}
    if key is not None:
        emit("FINAL", None, key, None, None, None)
    if out["row_kind"]:
        yield pd.DataFrame(out, columns=_FOLD_OUTPUT)


_FOLD_OUTPUT = [
    "row_kind",
    "order_id",
    "sku_id",
    "fc_id",
    "order_micros",
    "qty",
    "decision",
    "available_after",
    "allocated_after",
    "atp_after",
    "orders_allocated",
    "orders_backordered",
]


def _before(rows: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """``rows`` (of a key, in order of ``_chunk`` and ``_seq``) with the sum of each of ``sums`` over all rows before."""
    key, zero = [*_KEY, "_chunk"], F.lit(0).cast("long")
    inside = Window.partitionBy(*key).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*key).agg(*[F.sum(v).alias(name) for name, v in sums.items()])
    carried = totals.select(*key, *[F.coalesce(F.sum(name).over(earlier), zero).alias(f"_{name}") for name in sums])
    local = rows.withColumns({name: F.coalesce(F.sum(v).over(inside), zero) for name, v in sums.items()})
    return local.join(carried, key).withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums}).drop(*[f"_{n}" for n in sums])


def _fold_open_orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide the orders whose outcome hangs on each other; ``_room`` is what settled orders leave of the stock."""
    key, taken = None, 0
    for pdf in batches:
        filled = []
        for sku, fc, qty, room in zip(pdf["sku_id"], pdf["fc_id"], pdf["qty"], pdf["_room"], strict=True):
            if (sku, fc) != key:
                key, taken = (sku, fc), 0
            filled.append(qty <= room - taken)
            taken += qty if filled[-1] else 0
        yield pdf[["sku_id", "fc_id", "_chunk", "_seq"]].assign(_folded=filled)


def replay_in_chunks(
    events: DataFrame, opening_positions: DataFrame, chunk_seconds: int = CHUNK_SECONDS, rounds: int = 3
) -> DataFrame:
    """What :func:`replay_ledger` returns (but for running counts of decisions), with most orders settled without a fold."""
    kind, qty, zero = F.col("event_type"), F.col("qty").cast("long"), F.lit(0).cast("long")
    moves = of_kind(events, ORDER_CREATED, INVENTORY_ADJUSTMENT, STOCK_UPDATE).where(F.col("event_time").isNotNull())
    order = ["event_time", "event_type", "order_id", "qty", "available_qty"]
    moves = moves.select(*_KEY, *order).withColumns(
        {
            "_adj": F.when(kind == INVENTORY_ADJUSTMENT, F.coalesce(qty, zero)).otherwise(zero),
            "_reset": F.when(kind == STOCK_UPDATE, F.col("available_qty").cast("long")),
        }
    )
    opening = _opening(opening_positions)
    levels = _levels(moves, opening, [F.col(c).asc_nulls_first() for c in order], chunk_seconds)
    levels = materialize(levels.select(*_KEY, "_chunk", "_seq", *order, "on_hand_after"))

    orders = levels.where(kind == ORDER_CREATED).join(opening.select(*_KEY, "open_allocated"), _KEY, "left")
    # An order without a quantity is refused; one of zero or below always fits.
    orders = orders.withColumns(
        {"open_allocated": F.coalesce("open_allocated", zero), "_filled": F.when(qty.isNull(), F.lit(False)).when(qty <= 0, F.lit(True))}
    )
    sums = {"_settled": F.when(F.col("_filled"), qty), "_open": F.when(F.col("_filled").isNull(), qty)}
    room = F.col("on_hand_after") - F.col("open_allocated") - F.col("_settled")
    for _ in range(rounds):
        sure = F.when(qty <= room - F.col("_open"), F.lit(True)).when(qty > room, F.lit(False))
        orders = materialize(_before(orders, sums).withColumn("_filled", F.coalesce("_filled", sure)).drop(*sums))
    left = _before(orders, sums).where("_filled is null").select(*_KEY, "_chunk", "_seq", qty.alias("qty"), room.alias("_room"))
    folded = left.repartition(*_KEY).sortWithinPartitions(*_KEY, "_chunk", "_seq")
    folded = folded.mapInPandas(_fold_open_orders, "sku_id string, fc_id string, _chunk long, _seq int, _folded boolean")
    orders = orders.join(folded, [*_KEY, "_chunk", "_seq"], "left").withColumn("_filled", F.coalesce("_filled", "_folded"))
    orders = materialize(orders.drop("_folded"))

    own = F.when(F.col("_filled"), qty).otherwise(zero)
    after = _before(orders, {"_settled": own}).withColumn("allocated_after", F.col("open_allocated") + F.col("_settled") + own)
    atp = F.greatest(F.col("available_after") - F.col("allocated_after"), zero).alias("atp_after")
    decided = after.withColumn("available_after", F.col("on_hand_after")).select(
        F.lit("ORDER").alias("row_kind"),
        "order_id",
        *_KEY,
        F.unix_micros("event_time").alias("order_micros"),
        "qty",
        F.when(F.col("_filled"), F.lit(ALLOCATED)).otherwise(F.lit(BACKORDERED)).alias("decision"),
        "available_after",
        "allocated_after",
        atp,
    )
    last = levels.groupBy(*_KEY).agg(F.max_by("on_hand_after", F.struct("_chunk", "_seq")).alias("available_after"))
    counts = orders.groupBy(*_KEY).agg(
        F.sum(own).alias("_taken"), F.count_if("_filled").alias("orders_allocated"), F.count_if(~F.col("_filled")).alias("orders_backordered")
    )
    final = last.join(counts, _KEY, "left").join(opening, _KEY, "left")
    allocated = F.coalesce("open_allocated", zero) + F.coalesce("_taken", zero)
    final = final.withColumn("allocated_after", allocated).select(
        F.lit("FINAL").alias("row_kind"),
        *_KEY,
        "available_after",
        "allocated_after",
        atp,
        *[F.coalesce(c, zero).alias(c) for c in ("orders_allocated", "orders_backordered")],
    )
    return decided.unionByName(final, allowMissingColumns=True)


def replay_ledger(events: DataFrame, opening_positions: DataFrame, hot_movements: int = HOT_MOVEMENTS) -> DataFrame:
    """Replay all movements; rows of kind ``ORDER`` (decisions) and ``FINAL`` (one per key).

    Keys with more than ``hot_movements`` movements go through :func:`replay_in_chunks`, all others
    through the fold; both decide alike.
    """
    moves = of_kind(events, ORDER_CREATED, INVENTORY_ADJUSTMENT, STOCK_UPDATE)
    hot = materialize(moves.groupBy(*_KEY).count().where(F.col("count") > hot_movements).select(*_KEY))
    if hot.isEmpty():
        return fold_ledger(events, opening_positions)
    split = lambda df, how: df.join(hot, _KEY, how)
    folded = fold_ledger(split(events, "left_anti"), split(opening_positions, "left_anti"))
    chunked = replay_in_chunks(split(events, "left_semi"), split(opening_positions, "left_semi"))
    return folded.unionByName(chunked, allowMissingColumns=True)


def fold_ledger(events: DataFrame, opening_positions: DataFrame) -> DataFrame:
    """Run the allocation fold; rows of kind ``ORDER`` (decisions) and ``FINAL`` (one per key).

    Movements are timed ORDER_CREATED, INVENTORY_ADJUSTMENT and STOCK_UPDATE
    rows, processed per key by (event_time, event_type, order_id, qty,
    available_qty), NULLs first, after the key's opening balance.
    """
    kind = F.col("event_type")
    moves = (
        of_kind(events, ORDER_CREATED, INVENTORY_ADJUSTMENT, STOCK_UPDATE)
        .where(F.col("event_time").isNotNull())
        .select(
            *_KEY,
            F.when(kind == ORDER_CREATED, F.lit(_ORDER))
            .when(kind == INVENTORY_ADJUSTMENT, F.lit(_ADJUST))
            .otherwise(F.lit(_COUNT))
            .alias("_kind"),
            F.unix_micros("event_time").alias("_micros"),
            "event_type",
            "order_id",
            "qty",
            "available_qty",
            F.lit(0).cast("long").alias("_open_alloc"),
        )
    )
    opening = _opening(opening_positions).select(
        *_KEY,
        F.lit(_OPEN).alias("_kind"),
        F.lit(None).cast("long").alias("_micros"),
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("int").alias("qty"),
        F.col("open_available").cast("int").alias("available_qty"),
        F.col("open_allocated").alias("_open_alloc"),
    )
    rows = moves.unionByName(opening).select(
        *_KEY,
        "_kind",
        "_micros",
        "event_type",
        "order_id",
        "qty",
        "available_qty",
        F.coalesce(F.col("qty").cast("long"), F.lit(0)).alias("_qty"),
        F.col("qty").isNull().alias("_qty_null"),
        F.coalesce(F.col("available_qty").cast("long"), F.lit(0)).alias("_level"),
        F.col("available_qty").isNull().alias("_level_null"),
        "_open_alloc",
    )
    # Hash-partition by key and let adaptive execution size the partitions; it
    # never merges below the cluster's parallelism, so the fold keeps every core.
    ordered = rows.repartition(*_KEY).sortWithinPartitions(
        *_KEY,
        F.col("_kind") != _OPEN,
        F.col("_micros").asc_nulls_first(),
        F.col("event_type").asc_nulls_first(),
        F.col("order_id").asc_nulls_first(),
        F.col("qty").asc_nulls_first(),
        F.col("available_qty").asc_nulls_first(),
    )
    return ordered.mapInPandas(_fold_positions, DECISION_SCHEMA)


def allocate_orders(events: DataFrame, opening_positions: DataFrame) -> DataFrame:
    """One decision per timed order line, with the position after it."""
    return (
        replay_ledger(events, opening_positions)
        .where(F.col("row_kind") == "ORDER")
        .select(
            "order_id",
            *_KEY,
            F.timestamp_micros("order_micros").alias("order_time"),
            "qty",
            "decision",
            "available_after",
            "allocated_after",
            "atp_after",
        )
    )


def ledger_final_positions(events: DataFrame, opening_positions: DataFrame) -> DataFrame:
    """Closing position and decision counts per key after replaying every movement."""
    return (
        replay_ledger(events, opening_positions)
        .where(F.col("row_kind") == "FINAL")
        .select(
            *_KEY,
            F.col("available_after").alias("available_qty"),
            F.col("allocated_after").alias("allocated_qty"),
            F.col("atp_after").alias("atp_qty"),
            "orders_allocated",
            "orders_backordered",
        )
    )


def ledger_outcome_events(decisions: DataFrame, fulfillment_centers: DataFrame) -> DataFrame:
    """Ledger decisions shaped as event-log rows, with each FC's region looked up."""
    fcs = fulfillment_centers.select("fc_id", "region").dropDuplicates(["fc_id"])
    shaped = decisions.join(fcs, "fc_id", "left").select(
        F.col("decision").alias("event_type"),
        iso_utc_text("order_time").alias("event_ts"),
        *_KEY,
        "region",
        "order_id",
        "qty",
        F.col("available_after").cast("int").alias("available_qty"),
        F.col("allocated_after").cast("int").alias("allocated_qty"),
        F.col("atp_after").cast("int").alias("atp_qty"),
        F.when(F.col("decision") == BACKORDERED, F.lit(INSUFFICIENT_ATP)).alias("reason"),
    )
    return to_event_shape(shaped)


def allocation_decision_audit(events: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per order id, the ledger's decisions next to the outcomes recorded in the log."""
    kind = F.col("event_type")
    orders = of_kind(events, ORDER_CREATED).where(F.col("order_id").isNotNull()).select("order_id").distinct()
    ledger = decisions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("ledger_lines"),
        F.count_if(F.col("decision") == ALLOCATED).alias("ledger_allocated_lines"),
    )
    logged = (
        of_kind(events, ALLOCATED, BACKORDERED)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.bool_or(kind == ALLOCATED).alias("log_allocated"),
            F.bool_or(kind == BACKORDERED).alias("log_backordered"),
        )
    )
    out = orders.join(ledger, "order_id", "left").join(logged, "order_id", "left")
    lines = F.coalesce(F.col("ledger_lines"), F.lit(0))
    allocated_lines = F.coalesce(F.col("ledger_allocated_lines"), F.lit(0))
    log_alloc = F.coalesce(F.col("log_allocated"), F.lit(False))
    fully = (lines > 0) & (lines == allocated_lines)
    return out.select(
        "order_id",
        lines.cast("long").alias("ledger_lines"),
        allocated_lines.cast("long").alias("ledger_allocated_lines"),
        log_alloc.alias("log_allocated"),
        F.coalesce(F.col("log_backordered"), F.lit(False)).alias("log_backordered"),
        (fully == log_alloc).alias("agrees"),
    )


# ---------------------------------------------------------------------------
# Latest positions
# ---------------------------------------------------------------------------


def positions(events: DataFrame, as_of) -> DataFrame:
    """Latest (available, allocated, ATP) per key at or before ``as_of`` (ISO text or datetime).

    A comparison with a NULL time is never true, so untimed rows drop out
    without a separate NULL test (which would parse the text a second time).
    ``max`` over a struct picks the latest row and breaks ties by the greater
    allocated, then available, then ATP quantity, NULL lowest; it aggregates
    map-side, so a hot key costs one partial row per task. A text bound on
    ``event_ts`` reaches the scan and skips data after ``as_of``.
    """
    latest = F.max(F.struct("event_time", "allocated_qty", "available_qty", "atp_qty"))
    return (
        events.where(
            F.col("event_type").isin(*EVENT_KINDS)
            & (F.col("event_time") <= instant(as_of))
            & text_time_prefilter("event_ts", as_of)
        )
        .groupBy(*_KEY)
        .agg(latest.alias("_p"))
        .select(
            *_KEY,
            F.col("_p.event_time").alias("position_time"),
            F.col("_p.available_qty").alias("available_qty"),
            F.col("_p.allocated_qty").alias("allocated_qty"),
            F.col("_p.atp_qty").alias("atp_qty"),
        )
    )


def snapshot_positions(snapshots: DataFrame, as_of) -> DataFrame:
    """Latest counted position per key from the snapshot extract at or before ``as_of``."""
    latest = F.max(
        F.struct("snapshot_time", "allocated_qty", "available_qty", "atp_qty", "inventory_snapshot_id")
    )
    return (
        snapshots.withColumn("snapshot_time", parse_event_time("event_ts"))
        .where((F.col("snapshot_time") <= instant(as_of)) & text_time_prefilter("event_ts", as_of))
        .groupBy(*_KEY)
        .agg(latest.alias("_p"))
        .select(
            *_KEY,
            F.col("_p.inventory_snapshot_id").alias("inventory_snapshot_id"),
            F.col("_p.snapshot_time").alias("snapshot_time"),
            F.col("_p.available_qty").alias("available_qty"),
            F.col("_p.allocated_qty").alias("allocated_qty"),
            F.col("_p.atp_qty").alias("atp_qty"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the tests. The allocation fold is a
# recursive CTE that advances every key one movement per step.
# ---------------------------------------------------------------------------

_ON_HAND_CTE = EVENTS_CTE + """,
m AS (SELECT sku_id, fc_id, event_time, event_type, qty, available_qty,
             CASE WHEN event_type = 'INVENTORY_ADJUSTMENT' THEN coalesce(qty, 0) ELSE 0 END::BIGINT AS adj,
             CASE WHEN event_type = 'STOCK_UPDATE' THEN available_qty::BIGINT END AS rst
      FROM ev WHERE event_time IS NOT NULL AND event_type IN ('INVENTORY_ADJUSTMENT', 'STOCK_UPDATE')),
c AS (SELECT *, sum(adj) OVER w AS cum, last_value(rst IGNORE NULLS) OVER w AS rl, row_number() OVER w AS rn
      FROM m WINDOW w AS (PARTITION BY sku_id, fc_id ORDER BY event_time NULLS FIRST, event_type NULLS FIRST,
                          qty NULLS FIRST, available_qty NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, last_value(CASE WHEN rst IS NOT NULL THEN cum END IGNORE NULLS)
                  OVER (PARTITION BY sku_id, fc_id ORDER BY rn) AS rc
      FROM c),
roh AS (SELECT d.sku_id, d.fc_id, event_time, event_type, qty, d.available_qty, rn,
               CASE WHEN rl IS NOT NULL THEN rl + cum - rc ELSE coalesce(o.available_qty, 0) + cum END::BIGINT
                 AS on_hand_after
        FROM d LEFT JOIN (SELECT DISTINCT sku_id, fc_id, available_qty FROM opening_positions) o
          ON o.sku_id = d.sku_id AND o.fc_id = d.fc_id)
"""

RUNNING_ON_HAND_SQL = "WITH " + _ON_HAND_CTE + """
SELECT sku_id, fc_id, event_time, event_type, qty, available_qty, on_hand_after FROM roh
"""

_LEDGER_CTE = EVENTS_CTE + """,
mv AS (SELECT sku_id, fc_id, event_type, order_id, qty, available_qty, event_time,
              row_number() OVER (PARTITION BY sku_id, fc_id
                                 ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, order_id NULLS FIRST,
                                          qty NULLS FIRST, available_qty NULLS FIRST) AS rn
       FROM ev WHERE event_time IS NOT NULL
         AND event_type IN ('ORDER_CREATED', 'INVENTORY_ADJUSTMENT', 'STOCK_UPDATE')),
keys AS (SELECT sku_id, fc_id FROM mv UNION SELECT sku_id, fc_id FROM opening_positions),
st AS (SELECT k.sku_id, k.fc_id, coalesce(o.available_qty, 0)::BIGINT AS av,
              coalesce(o.allocated_qty, 0)::BIGINT AS al
       FROM keys k LEFT JOIN (SELECT DISTINCT sku_id, fc_id, available_qty, allocated_qty FROM opening_positions) o
         ON o.sku_id = k.sku_id AND o.fc_id = k.fc_id),
r AS (
  SELECT sku_id, fc_id, 0::BIGINT AS rn, av, al, NULL::VARCHAR AS decision FROM st
  UNION ALL
  SELECT r.sku_id, r.fc_id, r.rn + 1,
         CASE WHEN m.event_type = 'INVENTORY_ADJUSTMENT' THEN r.av + coalesce(m.qty, 0)
              WHEN m.event_type = 'STOCK_UPDATE' THEN coalesce(m.available_qty, r.av) ELSE r.av END,
         CASE WHEN m.event_type = 'ORDER_CREATED' AND m.qty IS NOT NULL
                   AND m.qty <= greatest(r.av - r.al, 0) THEN r.al + m.qty ELSE r.al END,
         CASE WHEN m.event_type = 'ORDER_CREATED' THEN
              CASE WHEN m.qty IS NOT NULL AND m.qty <= greatest(r.av - r.al, 0) THEN 'ALLOCATED'
                   ELSE 'BACKORDERED' END END
  FROM r JOIN mv m ON m.sku_id = r.sku_id AND m.fc_id = r.fc_id AND m.rn = r.rn + 1)
"""

ALLOCATE_ORDERS_SQL = "WITH RECURSIVE " + _LEDGER_CTE + """
SELECT m.order_id, m.sku_id, m.fc_id, m.event_time AS order_time, m.qty, r.decision,
       r.av AS available_after, r.al AS allocated_after, greatest(r.av - r.al, 0) AS atp_after
FROM r JOIN mv m ON m.sku_id = r.sku_id AND m.fc_id = r.fc_id AND m.rn = r.rn
WHERE r.decision IS NOT NULL
"""

LEDGER_FINAL_POSITIONS_SQL = "WITH RECURSIVE " + _LEDGER_CTE + """,
last AS (SELECT sku_id, fc_id, max(rn) AS rn,
                count(*) FILTER (WHERE decision = 'ALLOCATED')::BIGINT AS orders_allocated,
                count(*) FILTER (WHERE decision = 'BACKORDERED')::BIGINT AS orders_backordered
         FROM r GROUP BY sku_id, fc_id)
SELECT r.sku_id, r.fc_id, r.av AS available_qty, r.al AS allocated_qty,
       greatest(r.av - r.al, 0) AS atp_qty, last.orders_allocated, last.orders_backordered
FROM r JOIN last ON last.sku_id = r.sku_id AND last.fc_id = r.fc_id AND last.rn = r.rn
"""

LEDGER_OUTCOME_EVENTS_SQL = "WITH RECURSIVE " + _LEDGER_CTE + """,
d AS (SELECT m.order_id, m.sku_id, m.fc_id, m.event_time, m.qty, r.decision, r.av, r.al
      FROM r JOIN mv m ON m.sku_id = r.sku_id AND m.fc_id = r.fc_id AND m.rn = r.rn
      WHERE r.decision IS NOT NULL)
SELECT d.decision AS event_type,
       strftime(d.event_time, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(d.event_time) % 1000000 = 0 THEN ''
                 ELSE '.' || rtrim(lpad((microsecond(d.event_time) % 1000000)::VARCHAR, 6, '0'), '0') END
         || 'Z' AS event_ts,
       d.sku_id, d.fc_id, f.region, d.order_id, d.qty, d.av::INTEGER AS available_qty,
       d.al::INTEGER AS allocated_qty, greatest(d.av - d.al, 0)::INTEGER AS atp_qty,
       NULL::VARCHAR AS inventory_snapshot_id,
       CASE WHEN d.decision = 'BACKORDERED' THEN 'INSUFFICIENT_ATP' END AS reason
FROM d LEFT JOIN fulfillment_centers f ON f.fc_id = d.fc_id
"""

ALLOCATION_DECISION_AUDIT_SQL = "WITH RECURSIVE " + _LEDGER_CTE + """,
d AS (SELECT m.order_id, r.decision FROM r JOIN mv m ON m.sku_id = r.sku_id AND m.fc_id = r.fc_id
        AND m.rn = r.rn WHERE r.decision IS NOT NULL),
o AS (SELECT DISTINCT order_id FROM inventory_events WHERE event_type = 'ORDER_CREATED' AND order_id IS NOT NULL),
l AS (SELECT order_id, count(*) AS n, count(*) FILTER (WHERE decision = 'ALLOCATED') AS a FROM d GROUP BY order_id),
g AS (SELECT order_id, bool_or(event_type = 'ALLOCATED') AS la, bool_or(event_type = 'BACKORDERED') AS lb
      FROM inventory_events WHERE event_type IN ('ALLOCATED', 'BACKORDERED') AND order_id IS NOT NULL
      GROUP BY order_id)
SELECT o.order_id, coalesce(l.n, 0)::BIGINT AS ledger_lines, coalesce(l.a, 0)::BIGINT AS ledger_allocated_lines,
       coalesce(g.la, false) AS log_allocated, coalesce(g.lb, false) AS log_backordered,
       ((coalesce(l.n, 0) > 0 AND coalesce(l.n, 0) = coalesce(l.a, 0)) = coalesce(g.la, false)) AS agrees
FROM o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN g ON g.order_id = o.order_id
"""

POSITIONS_SQL = "WITH " + EVENTS_CTE + """,
k AS (SELECT *, row_number() OVER (PARTITION BY sku_id, fc_id
                                   ORDER BY event_time DESC, allocated_qty DESC NULLS LAST,
                                            available_qty DESC NULLS LAST, atp_qty DESC NULLS LAST) AS rn
      FROM ev WHERE event_type IN ('STOCK_UPDATE', 'ORDER_CREATED', 'ALLOCATED', 'BACKORDERED',
                                   'INVENTORY_ADJUSTMENT')
        AND event_time IS NOT NULL AND event_time <= TIMESTAMP '2026-03-08 18:00:00')
SELECT sku_id, fc_id, event_time AS position_time, available_qty, allocated_qty, atp_qty FROM k WHERE rn = 1
"""


def _snapshot_sql(body: str) -> str:
    return body.replace("{t}", event_time_sql("event_ts"))


SNAPSHOT_POSITIONS_SQL = _snapshot_sql("""
WITH s AS (SELECT *, {t} AS snapshot_time FROM inventory_snapshots),
k AS (SELECT *, row_number() OVER (PARTITION BY sku_id, fc_id
                                   ORDER BY snapshot_time DESC, allocated_qty DESC NULLS LAST,
                                            available_qty DESC NULLS LAST, atp_qty DESC NULLS LAST,
                                            inventory_snapshot_id DESC NULLS LAST) AS rn
      FROM s WHERE snapshot_time IS NOT NULL AND snapshot_time <= TIMESTAMP '2026-03-08 18:00:00')
SELECT sku_id, fc_id, inventory_snapshot_id, snapshot_time, available_qty, allocated_qty, atp_qty
FROM k WHERE rn = 1
""")

SNAPSHOT_RECONCILIATION_SQL = "WITH " + _ON_HAND_CTE + _snapshot_sql(""",
s AS (SELECT *, {t} AS snapshot_time FROM inventory_snapshots),
j AS (SELECT s.inventory_snapshot_id, s.sku_id, s.fc_id, s.snapshot_time, s.available_qty,
             (SELECT roh.on_hand_after FROM roh WHERE roh.sku_id = s.sku_id AND roh.fc_id = s.fc_id
                AND roh.event_time <= s.snapshot_time ORDER BY roh.rn DESC LIMIT 1) AS lvl
      FROM s WHERE s.snapshot_time IS NOT NULL)
SELECT j.inventory_snapshot_id, j.sku_id, j.fc_id, j.snapshot_time, j.available_qty,
       coalesce(j.lvl, o.available_qty, 0)::BIGINT AS ledger_on_hand,
       j.available_qty::BIGINT - coalesce(j.lvl, o.available_qty, 0)::BIGINT AS difference
FROM j LEFT JOIN (SELECT DISTINCT sku_id, fc_id, available_qty FROM opening_positions) o
  ON o.sku_id = j.sku_id AND o.fc_id = j.fc_id
""")
