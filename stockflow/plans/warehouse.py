"""Queries over a folder of warehouse tables.

Each function takes a session and the folder holding the Parquet tables
(``inventory_events.parquet``, ``fulfillment_centers.parquet`` and so on) and
returns a lazy DataFrame. Nothing is collected; callers decide what to do with
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import dashboard as d
from stockflow.operators import events as ev
from stockflow.operators import ledger, lookups
from stockflow.operators import metrics as m
from stockflow.operators import orders as orders_ops
from stockflow.operators import quality as q
from stockflow.operators import replenishment, risk, spells
from stockflow.session import load_table
from stockflow.sources import jsonl
from stockflow.sources import messages as msg


def event_log(spark: SparkSession, root: str) -> DataFrame:
    """The event log with ``event_time`` and ``event_date`` added."""
    return ev.normalize_events(load_table(spark, root, "inventory_events"))


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its parsed UTC ``event_time`` and ``event_date``; the original text is kept."""
    return ev.select_normalized(event_log(spark, root))


def stock_outs(spark: SparkSession, root: str) -> DataFrame:
    """Stock-out reports (exactly zero on hand) per SKU, FC and region: count and latest time."""
    return m.stock_outs(event_log(spark, root))


def backorders(spark: SparkSession, root: str) -> DataFrame:
    """Backordered quantity, distinct orders and latest backorder per SKU, FC and region."""
    return m.backorders(event_log(spark, root))


def inventory_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Negative levels and position mismatches per SKU, FC and region, groups with a problem only."""
    return m.inventory_accuracy(event_log(spark, root))


def order_allocation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each order event paired with every allocation of its order id, with lag and flags."""
    return m.order_allocation_pairs(event_log(spark, root))


def first_allocation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each order event paired with its earliest allocation only."""
    return m.first_allocation_pairs(event_log(spark, root))


def allocation_success_5m(spark: SparkSession, root: str) -> DataFrame:
    """Share of order pairs allocated within ten minutes per 5-minute bucket, FC and region."""
    return m.allocation_success_5m(event_log(spark, root))


def allocation_success_5m_first_only(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute allocation success counting each order line once, by its first allocation."""
    return m.allocation_success(m.first_allocation_pairs(event_log(spark, root)), 5)


def allocation_success_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Allocation success per hour of order time, FC and region."""
    return m.allocation_success(m.order_allocation_pairs(event_log(spark, root)), 60)


def allocation_lag(spark: SparkSession, root: str) -> DataFrame:
    """Count, exact mean and approximate P95 lag of allocated orders that had stock, per SKU, FC, region."""
    return m.allocation_lag(event_log(spark, root))


def allocation_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Count, exact mean and approximate P95 lag per order FC and UTC day of order time."""
    return m.allocation_lag_daily(m.order_allocation_pairs(event_log(spark, root)))


def fc_lag_p95_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and P95 lag per order FC over the whole log."""
    return m.fc_lag_percentiles(m.order_allocation_pairs(event_log(spark, root)))


def stock_out_backorder_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Groups with both stock-outs and backorders, with the figures of each."""
    return m.stock_out_backorder_overlap(event_log(spark, root))


def event_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its negative-level and mismatch flags."""
    return ev.event_quality_flags(load_table(spark, root, "inventory_events"))


def with_region(spark: SparkSession, root: str) -> DataFrame:
    """Opening positions with each FC's region; unknown FCs keep a NULL region."""
    return ev.with_region(
        load_table(spark, root, "opening_positions"), load_table(spark, root, "fulfillment_centers")
    )


def with_atp(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows with ATP recomputed as max(on hand - reserved, 0) next to the reported value."""
    return ev.with_atp(load_table(spark, root, "inventory_snapshots"))


def backorder_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Every backorder with the other active FCs that had enough stock then: their number and the best of them."""
    return lookups.backorder_alternatives(event_log(spark, root), load_table(spark, root, "fulfillment_centers"))


def days_of_cover(spark: SparkSession, root: str, as_of: str = "2026-03-09T00:00:00Z", window: str = "7 days") -> DataFrame:
    """Days until each SKU runs out at each FC, from its stock and the orders of the ``window`` before ``as_of``."""
    return replenishment.days_of_cover(event_log(spark, root), as_of, window)


def order_demand_forecast(spark: SparkSession, root: str, forecast_date: str = "2026-03-08") -> DataFrame:
    """The quantity of each SKU forecast to be ordered at each FC on ``forecast_date``, next to what was."""
    return replenishment.order_demand_forecast(event_log(spark, root), forecast_date)


def skus_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of SKUs that share orders, how often those are split over FCs, and how far beyond chance they meet."""
    return orders_ops.skus_ordered_together(load_table(spark, root, "inventory_events"))


def stock_transfer_plan(spark: SparkSession, root: str, as_of: str = "2026-03-09T00:00:00Z", window: str = "7 days") -> DataFrame:
    """Per SKU, what FCs with more stock than a ``window`` of orders send to those with less."""
    return replenishment.stock_transfer_plan(event_log(spark, root), load_table(spark, root, "fulfillment_centers"), as_of, window)


def late_allocation_risk(spark: SparkSession, root: str, cutoff: str = "2026-03-08T00:00:00Z") -> DataFrame:
    """Order lines created from ``cutoff`` on with the chance that each isn't allocated within ten minutes."""
    return risk.late_allocation_risk(event_log(spark, root), cutoff)


# Reporting instant of the registered dashboard views; callers pass their own.
REPORT_AS_OF = "2026-03-08T18:00:00Z"


def order_status(spark: SparkSession, root: str) -> DataFrame:
    """One status line per order id: lines, creation, first allocation, outcome counts, status."""
    return orders_ops.order_status(event_log(spark, root))


def backorders_later_allocated(spark: SparkSession, root: str) -> DataFrame:
    """Orders allocated strictly after their first backorder, with the minutes it took."""
    return orders_ops.backorders_later_allocated(event_log(spark, root))


def unknown_fc_events(spark: SparkSession, root: str) -> DataFrame:
    """Events at FCs the FC table does not list, per FC id and kind."""
    return q.unknown_fc_events(
        load_table(spark, root, "inventory_events"), load_table(spark, root, "fulfillment_centers")
    )


def region_mismatch_events(spark: SparkSession, root: str) -> DataFrame:
    """Events at a known FC whose copied region is missing or differs from the FC's."""
    return q.region_mismatch_events(
        load_table(spark, root, "inventory_events"), load_table(spark, root, "fulfillment_centers")
    )


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Event rows present more than once, with their number of copies."""
    return q.duplicate_event_report(load_table(spark, root, "inventory_events"))


def fc_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, outcomes, stock-outs and net adjustment per FC and UTC day."""
    return q.fc_daily_summary(event_log(spark, root))


def dashboard_scope(
    spark: SparkSession,
    root: str,
    as_of: str = REPORT_AS_OF,
    window: str = "15 minutes",
    fc_id: str | None = "FC-01",
    region: str | None = None,
    sku: str | None = "sku-000004",
) -> DataFrame:
    """Events in the trailing window before ``as_of``, narrowed by FC, region and SKU text."""
    events = event_log(spark, root)
    return ev.select_normalized(d.scope(events, as_of, window, fc_id, region, sku))


def success_kpi(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Success rate over the last 15 minutes and the last day before ``as_of``."""
    return d.success_kpi(d.pairs_as_of(event_log(spark, root), as_of, d.DAY), as_of)


def negative_inventory_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Number of negative on-hand events and of FCs with one."""
    return d.negative_inventory_kpi(load_table(spark, root, "inventory_events"))


def lag_kpi(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Exact P95 lag of recent eligible orders and whether it beats the 10-minute target."""
    return d.lag_kpi(d.pairs_as_of(event_log(spark, root), as_of, d.WINDOW), as_of)


def success_trend(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Success rate per 5-minute bucket across all FCs over the day before ``as_of``."""
    return d.success_trend(d.pairs_as_of(event_log(spark, root), as_of, d.DAY), as_of)


def lag_distribution(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Histogram of eligible lags in one-minute bins over the day before ``as_of``."""
    return d.lag_distribution(d.pairs_as_of(event_log(spark, root), as_of, d.DAY), as_of)


def fc_kpi_board(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Orders, success rate, negative events and exact P95 lag for every listed FC over the day."""
    events = event_log(spark, root)
    return d.fc_kpi_board(
        events, d.pairs_as_of(events, as_of, d.DAY), load_table(spark, root, "fulfillment_centers"), as_of
    )


def region_kpi_board(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Orders, success rate and exact P95 lag per order region over the day."""
    return d.region_kpi_board(d.pairs_as_of(event_log(spark, root), as_of, d.DAY), as_of)


def stock_out_detail(spark: SparkSession, root: str) -> DataFrame:
    """The stock-out tab: the 50 most frequent stock-out groups with their last time."""
    return d.stock_out_detail(m.stock_outs(event_log(spark, root), ordered=False))


def top_stock_out_skus(spark: SparkSession, root: str, n: int = d.TOP_SKUS) -> DataFrame:
    """The SKUs with the most stock-out reports across all FCs."""
    return d.top_stock_out_skus(load_table(spark, root, "inventory_events"), n)


def top_backorder_skus(spark: SparkSession, root: str, n: int = d.TOP_SKUS) -> DataFrame:
    """The SKUs with the largest backordered quantity across all FCs."""
    return d.top_backorder_skus(load_table(spark, root, "inventory_events"), n)


def parse_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored JSON lines parsed into typed events; blank lines dropped, broken ones all NULL."""
    return jsonl.parse_event_lines(load_table(spark, root, "event_lines"))


def event_line_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per file: total, blank, unparseable, unreadable-time and wrongly typed lines."""
    return jsonl.event_line_errors(load_table(spark, root, "event_lines"))


def decode_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages decoded into typed events, once per partition and offset."""
    return msg.decode_event_messages(load_table(spark, root, "event_messages"))


def message_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose key is not the order id (or absent when there is none)."""
    return msg.message_key_mismatch(load_table(spark, root, "event_messages"))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per FC: messages, those reaching the broker over 15 minutes late, and the worst delay."""
    return msg.late_message_report(load_table(spark, root, "event_messages"))


def publish_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """The keyed messages that ``sources.messages.publish`` sends for every event."""
    return msg.encode_messages(load_table(spark, root, "inventory_events"))


def running_on_hand(spark: SparkSession, root: str) -> DataFrame:
    """On-hand level after each adjustment and stock count, per SKU and FC."""
    return ledger.running_on_hand(event_log(spark, root), load_table(spark, root, "opening_positions"))


def allocate_orders(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's all-or-nothing decision for each timed order line, with the position after it."""
    return ledger.allocate_orders(event_log(spark, root), load_table(spark, root, "opening_positions"))


def ledger_final_positions(spark: SparkSession, root: str) -> DataFrame:
    """Closing position and decision counts per SKU and FC after the ledger replay."""
    return ledger.ledger_final_positions(event_log(spark, root), load_table(spark, root, "opening_positions"))


def ledger_outcome_events(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's decisions shaped as event-log rows with each FC's region."""
    decisions = ledger.allocate_orders(event_log(spark, root), load_table(spark, root, "opening_positions"))
    return ledger.ledger_outcome_events(decisions, load_table(spark, root, "fulfillment_centers"))


def allocation_decision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per order id, the ledger's decisions next to the outcomes in the log."""
    events = event_log(spark, root)
    decisions = ledger.allocate_orders(events, load_table(spark, root, "opening_positions"))
    return ledger.allocation_decision_audit(events, decisions)


def positions(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Latest on-hand, reserved and ATP per SKU and FC at ``as_of``."""
    return ledger.positions(event_log(spark, root), as_of)


def snapshot_positions(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Latest counted position per SKU and FC from the snapshot extract at ``as_of``."""
    return ledger.snapshot_positions(load_table(spark, root, "inventory_snapshots"), as_of)


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each counted snapshot next to the on-hand level the ledger implies at its instant."""
    return ledger.snapshot_reconciliation(
        load_table(spark, root, "inventory_snapshots"),
        event_log(spark, root),
        load_table(spark, root, "opening_positions"),
    )


def stock_out_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each period a SKU stays empty at an FC: from its first zero count to the next restock."""
    return spells.stock_out_spells(event_log(spark, root))


def fc_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Order lines opened, cleared and still open at the end of each UTC day, per order FC."""
    return orders_ops.fc_backlog_daily(event_log(spark, root))
