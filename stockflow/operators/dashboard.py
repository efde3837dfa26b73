"""Dashboard queries: trailing-window scope, headline figures, charts and detail tabs.

Every figure takes an explicit ``as_of`` instead of reading the clock, so a
view can be recomputed exactly. Rates come from counts and percentiles from the
underlying lags; nothing averages group-level rates or percentiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import bucket_bounds, half_up_rate, in_window, instant, is_negative, text_time_prefilter
from stockflow.operators.events import EVENTS_CTE, of_kind, stock_out_rows
from stockflow.operators.metrics import lag_eligible, order_allocation_pairs
from stockflow.operators.ranking import ranked, sort_columns
from stockflow.schema import ALLOCATED, BACKORDERED, GROUP_KEY, ORDER_CREATED
from stockflow.session import new_work_dir

# Headline defaults: a 15-minute window, a 24-hour day, a 10-minute lag target.
WINDOW = "15 minutes"
DAY = "24 hours"
LAG_TARGET_MINUTES = 10
TOP_SKUS = 20
DETAIL_ROWS = 50

def scope(
    events: DataFrame,
    as_of,
    window=WINDOW,
    fc_id: str | None = None,
    region: str | None = None,
    sku: str | None = None,
    time_col: str = "event_time",
) -> DataFrame:
    """Rows in the trailing window, optionally narrowed by exact FC and region and a SKU substring.

    The SKU match lower-cases both sides and does not trim. An unset filter keeps everything.
    """
    cond = in_window(time_col, as_of, window) & text_time_prefilter("event_ts", as_of, window)
    if fc_id is not None:
        cond = cond & (F.col("fc_id") == F.lit(fc_id))
    if region is not None:
        cond = cond & (F.col("region") == F.lit(region))
    if sku is not None:
        cond = cond & F.lower(F.col("sku_id")).contains(sku.lower())
    return events.where(cond)


def orders_in_window(events: DataFrame, as_of, window) -> DataFrame:
    """Order lines created in the trailing window, with what pairing needs of them."""
    created = in_window("event_time", as_of, window) & text_time_prefilter("event_ts", as_of, window)
    orders = events.where(F.col("event_type").isin(ORDER_CREATED) & created)
    return orders.select("event_type", "order_id", *GROUP_KEY, "qty", "atp_qty", "event_time")


def pairs_as_of(events: DataFrame, as_of, window=None) -> DataFrame:
    """Order/allocation pairs as the log stood at ``as_of``: later or untimed allocations are dropped first.

    With ``window``, only orders created in the trailing window are paired, and
    both sides carry a text prefilter on ``event_ts`` that reaches the scan.
    Those orders are few and are stored first, so Spark knows their real size when it plans the joins,
    rather than a guess from the size of the log. It then sends their ids to where the
    allocations are read, and allocations of other orders are never shuffled.
    """
    allocs = of_kind(events, ALLOCATED).where(
        (F.col("event_time") <= instant(as_of)) & text_time_prefilter("event_ts", as_of)
    )
    if window is not None:
        path = new_work_dir(events.sparkSession, "orders-in-window")
        orders_in_window(events, as_of, window).write.parquet(path)
        events = events.sparkSession.read.parquet(path)
        allocs = allocs.join(events.where("order_id is not null").select("order_id"), "order_id", "left_semi")
    return order_allocation_pairs(events, allocs)


def _nearest_rank_p95(col: str) -> Column:
    # percentile_disc is the exact nearest-rank percentile (position ceil(p * m)).
    # It aggregates counts per distinct value, so a hot group costs memory in
    # distinct lags, not in rows.
    return F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {col})")


def success_kpi(pairs: DataFrame, as_of, window=WINDOW, day=DAY) -> DataFrame:
    """Success rate over the trailing window and the trailing day; exactly one row."""
    in_w = in_window("order_created_time", as_of, window)
    in_d = in_window("order_created_time", as_of, day)
    on_time = F.coalesce(F.col("allocated_within_10_min"), F.lit(False))
    counted = pairs.where(in_d | in_w).agg(
        F.count_if(in_w).alias("window_orders"),
        F.count_if(in_w & on_time).alias("window_in_time"),
        F.count_if(in_d).alias("day_orders"),
        F.count_if(in_d & on_time).alias("day_in_time"),
    )
    return counted.select(
        "window_orders",
        "window_in_time",
        half_up_rate("window_in_time", "window_orders").alias("window_success_rate"),
        "day_orders",
        "day_in_time",
        half_up_rate("day_in_time", "day_orders").alias("day_success_rate"),
    )


def negative_inventory_kpi(events: DataFrame) -> DataFrame:
    """Number of negative on-hand events and of distinct FCs with one; exactly one row."""
    neg = is_negative()
    return events.agg(
        F.count_if(neg).alias("negative_events"),
        F.count_distinct(F.when(neg, F.col("fc_id"))).alias("fcs_affected"),
    )


def lag_kpi(
    pairs: DataFrame, as_of, window=WINDOW, target_minutes=LAG_TARGET_MINUTES, exact: bool = True
) -> DataFrame:
    """P95 lag of recent eligible orders, and whether it is strictly below the target.

    ``exact=True`` gives the nearest-rank value; ``exact=False`` uses the
    mergeable ``percentile_approx`` sketch instead.
    """
    kept = lag_eligible(pairs.where(in_window("order_created_time", as_of, window)))
    p95 = (
        _nearest_rank_p95("allocation_lag_minutes")
        if exact
        else F.percentile_approx("allocation_lag_minutes", 0.95, 10000)
    )
    return kept.agg(
        F.count(F.lit(1)).alias("lag_orders"),
        p95.alias("p95_lag_minutes"),
    ).withColumn("meets_target", F.col("p95_lag_minutes") < F.lit(float(target_minutes)))


def success_trend(pairs: DataFrame, as_of, window=DAY, bucket_minutes: int = 5) -> DataFrame:
    """Success rate per epoch-aligned bucket across all FCs over the trailing window."""
    start, _ = bucket_bounds("order_created_time", bucket_minutes)
    counted = (
        pairs.where(in_window("order_created_time", as_of, window))
        .groupBy(start.alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("orders_created"),
            F.count_if(F.col("allocated_within_10_min")).alias("orders_allocated_within_10_min"),
        )
    )
    return counted.select(
        "bucket_start",
        (F.col("bucket_start") + F.expr(f"INTERVAL {bucket_minutes} MINUTES")).alias("bucket_end"),
        "orders_created",
        "orders_allocated_within_10_min",
        half_up_rate("orders_allocated_within_10_min", "orders_created").alias(
            "allocation_success_rate"
        ),
    )


def lag_distribution(pairs: DataFrame, as_of, window=DAY, bin_minutes: int = 1) -> DataFrame:
    """Histogram of eligible lags in ``bin_minutes`` bins; negative lags fall in negative bins."""
    lag = F.col("allocation_lag_minutes")
    kept = pairs.where(
        in_window("order_created_time", as_of, window)
        & F.col("atp_available_at_order")
        & lag.isNotNull()
    )
    bin_start = (F.floor(lag / F.lit(float(bin_minutes))) * F.lit(bin_minutes)).cast("long")
    return kept.groupBy(bin_start.alias("bin_start_minutes")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def _board_figures(pairs: DataFrame, group_col: str) -> DataFrame:
    return pairs.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("allocated_within_10_min")).alias("_in_time"),
        F.expr(
            "percentile_disc(0.95) WITHIN GROUP (ORDER BY allocation_lag_minutes) "
            "FILTER (WHERE atp_available_at_order AND allocated_time IS NOT NULL)"
        ).alias("p95_lag_minutes"),
    ).select(
        group_col,
        "orders",
        half_up_rate("_in_time", "orders").alias("success_rate"),
        "p95_lag_minutes",
    )


def fc_kpi_board(
    events: DataFrame, pairs: DataFrame, fulfillment_centers: DataFrame, as_of, window=DAY
) -> DataFrame:
    """Orders, success rate, negative events and exact P95 lag per listed FC over the trailing window.

    Every FC in the FC table appears, with zero counts when it had no events.
    The per-FC figures are aggregated first, so the final join is between two
    tables of one row per FC.
    """
    kept = pairs.where(in_window("order_created_time", as_of, window))
    figures = _board_figures(kept, "order_fc_id").withColumnRenamed("order_fc_id", "fc_id")
    negatives = (
        events.where(
            in_window("event_time", as_of, window) & text_time_prefilter("event_ts", as_of, window) & is_negative()
        )
        .groupBy("fc_id")
        .agg(F.count(F.lit(1)).alias("negative_events"))
    )
    fcs = fulfillment_centers.select("fc_id", "region")
    return (
        fcs.join(figures, "fc_id", "left")
        .join(negatives, "fc_id", "left")
        .select(
            "fc_id",
            "region",
            F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
            "success_rate",
            F.coalesce(F.col("negative_events"), F.lit(0)).cast("long").alias("negative_events"),
            "p95_lag_minutes",
        )
    )


def region_kpi_board(pairs: DataFrame, as_of, window=DAY) -> DataFrame:
    """Orders, success rate and exact P95 lag per order region over the trailing window."""
    kept = pairs.where(in_window("order_created_time", as_of, window))
    return _board_figures(kept, "order_region").select(
        "order_region", "orders", "success_rate", "p95_lag_minutes"
    )


def stock_out_detail(stock_outs_table: DataFrame, n: int = DETAIL_ROWS) -> DataFrame:
    """The stock-out tab: the ``n`` most frequent stock-out groups with their last time."""
    top = ranked(stock_outs_table, sort_columns("stock_outs"), n)
    return top.select(
        "rank_no",
        "sku_id",
        "fc_id",
        F.col("stock_out_count").alias("count"),
        F.col("last_stock_out_time").alias("last_ts"),
    )


# Detail tabs: the stored table behind each tab and the columns it shows.
DETAIL_TABS = {
    "stock-outs": ("stock_outs", ["sku_id", "fc_id", "stock_out_count", "last_stock_out_time"]),
    "backorders": (
        "backorders",
        ["sku_id", "fc_id", "region", "backordered_qty", "orders_affected", "last_backorder_time"],
    ),
    "inventory-accuracy": (
        "inventory_accuracy",
        ["sku_id", "fc_id", "region", "negative_inventory_count", "mismatch_count"],
    ),
}


def detail_table(metric_table: DataFrame, tab: str, n: int = DETAIL_ROWS) -> DataFrame:
    """One detail tab: the first ``n`` rows of its metric table in the table's fixed order.

    The stock-out tab shows SKU, FC, count and last time (see
    :func:`stock_out_detail`); the backorder and accuracy tabs show their
    tables' columns.
    """
    if tab not in DETAIL_TABS:
        raise ValueError(f"unknown tab {tab!r}; expected one of {sorted(DETAIL_TABS)}")
    if tab == "stock-outs":
        return stock_out_detail(metric_table, n)
    table, cols = DETAIL_TABS[tab]
    return ranked(metric_table, sort_columns(table), n).select("rank_no", *cols)


def top_stock_out_skus(events: DataFrame, n: int = TOP_SKUS) -> DataFrame:
    """The ``n`` SKUs with the most stock-out reports across all FCs."""
    per_sku = stock_out_rows(events).groupBy("sku_id").agg(F.count(F.lit(1)).alias("stock_out_count"))
    order = [F.col("stock_out_count").desc(), F.col("sku_id").asc_nulls_last()]
    return ranked(per_sku, order, n)


def top_backorder_skus(events: DataFrame, n: int = TOP_SKUS) -> DataFrame:
    """The ``n`` SKUs with the largest backordered quantity (NULL as 0) across all FCs."""
    per_sku = (
        of_kind(events, BACKORDERED)
        .groupBy("sku_id")
        .agg(F.sum(F.coalesce(F.col("qty").cast("long"), F.lit(0))).alias("backordered_qty"))
    )
    order = [F.col("backordered_qty").desc(), F.col("sku_id").asc_nulls_last()]
    return ranked(per_sku, order, n)


# Reference SQL (DuckDB dialect) for the tests, at one fixed reporting instant.

SQL_AS_OF = "TIMESTAMP '2026-03-08 18:00:00'"


def _pairs_as_of_cte(as_of_sql: str) -> str:
    return EVENTS_CTE + f""",
o AS (SELECT order_id, sku_id AS order_sku_id, fc_id AS order_fc_id, region AS order_region,
             qty AS order_qty, atp_qty AS order_atp_qty, event_time AS order_created_time
      FROM ev WHERE event_type = 'ORDER_CREATED'),
a AS (SELECT order_id, event_time AS allocated_time FROM ev
      WHERE event_type = 'ALLOCATED' AND order_id IS NOT NULL AND event_time IS NOT NULL
        AND event_time <= {as_of_sql}),
p AS (SELECT o.*, a.allocated_time,
             (floor(epoch(a.allocated_time))::BIGINT - floor(epoch(o.order_created_time))::BIGINT)
               / 60::DOUBLE AS allocation_lag_minutes
      FROM o LEFT JOIN a ON o.order_id = a.order_id),
pairs AS (SELECT *, allocation_lag_minutes BETWEEN 0 AND 10 AS allocated_within_10_min,
                 order_atp_qty >= order_qty AS atp_available_at_order FROM p)
"""


def _win(col: str, seconds: int, as_of_sql: str = SQL_AS_OF) -> str:
    return f"({col} > {as_of_sql} - INTERVAL {seconds} SECOND AND {col} <= {as_of_sql})"


def _rate(hits: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN ((20000 * {hits} + {total}) // (2 * {total})) / 100::DOUBLE END"


DASHBOARD_SCOPE_SQL = "WITH " + EVENTS_CTE + f"""
SELECT event_type, event_ts, sku_id, fc_id, region, order_id, qty, available_qty, allocated_qty,
       atp_qty, inventory_snapshot_id, reason, event_time, event_date
FROM ev
WHERE {_win('event_time', 900)} AND fc_id = 'FC-01' AND contains(lower(sku_id), 'sku-000004')
"""

SUCCESS_KPI_SQL = "WITH " + _pairs_as_of_cte(SQL_AS_OF) + f""",
c AS (SELECT count(*) FILTER (WHERE {_win('order_created_time', 900)}) AS wo,
             count(*) FILTER (WHERE {_win('order_created_time', 900)} AND allocated_within_10_min) AS wi,
             count(*) FILTER (WHERE {_win('order_created_time', 86400)}) AS d_o,
             count(*) FILTER (WHERE {_win('order_created_time', 86400)} AND allocated_within_10_min) AS di
      FROM pairs)
SELECT wo::BIGINT AS window_orders, wi::BIGINT AS window_in_time, {_rate('wi', 'wo')} AS window_success_rate,
       d_o::BIGINT AS day_orders, di::BIGINT AS day_in_time, {_rate('di', 'd_o')} AS day_success_rate
FROM c
"""

NEGATIVE_INVENTORY_KPI_SQL = """
SELECT count(*) FILTER (WHERE available_qty < 0)::BIGINT AS negative_events,
       count(DISTINCT fc_id) FILTER (WHERE available_qty < 0)::BIGINT AS fcs_affected
FROM inventory_events
"""

LAG_KPI_SQL = "WITH " + _pairs_as_of_cte(SQL_AS_OF) + f""",
k AS (SELECT * FROM pairs WHERE {_win('order_created_time', 900)} AND atp_available_at_order
        AND allocated_time IS NOT NULL),
r AS (SELECT allocation_lag_minutes AS v, row_number() OVER (ORDER BY allocation_lag_minutes) AS rn,
             count(allocation_lag_minutes) OVER () AS m
      FROM k WHERE allocation_lag_minutes IS NOT NULL),
q AS (SELECT (SELECT count(*) FROM k)::BIGINT AS lag_orders,
             (SELECT max(v) FROM r WHERE rn = (95 * m + 99) // 100) AS p95_lag_minutes)
SELECT lag_orders, p95_lag_minutes, p95_lag_minutes < 10 AS meets_target FROM q
"""

SUCCESS_TREND_SQL = "WITH " + _pairs_as_of_cte(SQL_AS_OF) + f""",
b AS (SELECT make_timestamp((floor(epoch(order_created_time))::BIGINT // 300) * 300 * 1000000)
               AS bucket_start, allocated_within_10_min
      FROM pairs WHERE {_win('order_created_time', 86400)})
SELECT bucket_start, bucket_start + INTERVAL 300 SECOND AS bucket_end, count(*)::BIGINT AS orders_created,
       count(*) FILTER (WHERE allocated_within_10_min)::BIGINT AS orders_allocated_within_10_min,
       {_rate('count(*) FILTER (WHERE allocated_within_10_min)', 'count(*)')} AS allocation_success_rate
FROM b GROUP BY bucket_start
"""

LAG_DISTRIBUTION_SQL = "WITH " + _pairs_as_of_cte(SQL_AS_OF) + f"""
SELECT floor(allocation_lag_minutes / 1)::BIGINT * 1 AS bin_start_minutes, count(*)::BIGINT AS orders
FROM pairs
WHERE {_win('order_created_time', 86400)} AND atp_available_at_order AND allocation_lag_minutes IS NOT NULL
GROUP BY 1
"""


def _board_sql(group_col: str) -> str:
    return f"""
k AS (SELECT * FROM pairs WHERE {_win('order_created_time', 86400)}),
r AS (SELECT {group_col} AS g, allocation_lag_minutes AS v,
             row_number() OVER (PARTITION BY {group_col} ORDER BY allocation_lag_minutes) AS rn,
             count(allocation_lag_minutes) OVER (PARTITION BY {group_col}) AS m
      FROM k WHERE atp_available_at_order AND allocated_time IS NOT NULL
        AND allocation_lag_minutes IS NOT NULL),
q AS (SELECT g, v AS p95 FROM r WHERE rn = (95 * m + 99) // 100),
f AS (SELECT {group_col} AS g, count(*) AS n,
             count(*) FILTER (WHERE allocated_within_10_min) AS w FROM k GROUP BY {group_col})
"""


FC_KPI_BOARD_SQL = "WITH " + _pairs_as_of_cte(SQL_AS_OF) + "," + _board_sql("order_fc_id") + f""",
neg AS (SELECT fc_id, count(*) AS n FROM ev WHERE {_win('event_time', 86400)} AND available_qty < 0
        GROUP BY fc_id)
SELECT c.fc_id, c.region, coalesce(f.n, 0)::BIGINT AS orders, {_rate('f.w', 'f.n')} AS success_rate,
       coalesce(neg.n, 0)::BIGINT AS negative_events, q.p95 AS p95_lag_minutes
FROM fulfillment_centers c LEFT JOIN f ON f.g = c.fc_id LEFT JOIN q ON q.g = c.fc_id
LEFT JOIN neg ON neg.fc_id = c.fc_id
"""

REGION_KPI_BOARD_SQL = "WITH " + _pairs_as_of_cte(SQL_AS_OF) + "," + _board_sql("order_region") + f"""
SELECT f.g AS order_region, f.n::BIGINT AS orders, {_rate('f.w', 'f.n')} AS success_rate,
       q.p95 AS p95_lag_minutes
FROM f LEFT JOIN q ON q.g IS NOT DISTINCT FROM f.g
"""

STOCK_OUT_DETAIL_SQL = "WITH " + EVENTS_CTE + """,
so AS (SELECT sku_id, fc_id, region, count(*) AS c, max(event_time) AS t FROM ev
       WHERE event_type = 'STOCK_UPDATE' AND available_qty = 0 GROUP BY sku_id, fc_id, region),
r AS (SELECT row_number() OVER (ORDER BY c DESC NULLS LAST, t DESC NULLS LAST, sku_id ASC NULLS LAST,
                                         fc_id ASC NULLS LAST, region ASC NULLS LAST)::INTEGER AS rank_no,
             sku_id, fc_id, c::BIGINT AS count, t AS last_ts FROM so)
SELECT * FROM r WHERE rank_no <= 50
"""

TOP_STOCK_OUT_SKUS_SQL = """
WITH s AS (SELECT sku_id, count(*)::BIGINT AS stock_out_count FROM inventory_events
           WHERE event_type = 'STOCK_UPDATE' AND available_qty = 0 GROUP BY sku_id),
r AS (SELECT row_number() OVER (ORDER BY stock_out_count DESC, sku_id ASC NULLS LAST)::INTEGER AS rank_no,
             sku_id, stock_out_count FROM s)
SELECT * FROM r WHERE rank_no <= 20
"""

TOP_BACKORDER_SKUS_SQL = """
WITH s AS (SELECT sku_id, sum(coalesce(qty, 0))::BIGINT AS backordered_qty FROM inventory_events
           WHERE event_type = 'BACKORDERED' GROUP BY sku_id),
r AS (SELECT row_number() OVER (ORDER BY backordered_qty DESC, sku_id ASC NULLS LAST)::INTEGER AS rank_no,
             sku_id, backordered_qty FROM s)
SELECT * FROM r WHERE rank_no <= 20
"""
