"""The chance that a new order line won't be allocated within ten minutes.

The model is a table of late shares. Lines are put into cells by what is known when they are
created: whether stock covered the quantity, how many lines of the same order had
arrived, whether stock covered any of them (one allocation serves the whole order),
and whether the line has an order id at all. A cell's share is drawn towards that of all lines,
and its share at one FC towards the cell's, the more so the fewer lines speak for it. So every
line gets a probability between 0 and 1, also in cells never seen before.

All of it is sums over lines; the tables of shares have a row for each cell and FC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import instant
from stockflow.operators.metrics import ON_TIME_MINUTES, first_allocation_pairs
from stockflow.session import materialize

_MOST_LINES = 3  # orders with more lines share a cell


def line_features(events: DataFrame) -> DataFrame:
    """Every timed order line with its outcome ``late`` and the cell it falls into by what was known at its creation."""
    pairs = first_allocation_pairs(events).where(F.col("order_created_time").isNotNull())
    lines = pairs.select(
        "order_id",
        "order_sku_id",
        "order_fc_id",
        "order_created_time",
        (~F.coalesce("allocated_within_10_min", F.lit(False))).alias("late"),
        F.col("atp_available_at_order").alias("covered"),
    )
    lines = materialize(lines)
    # Lines of an order are summed up by instant first, so that only instants are put in order.
    instants = lines.where("order_id is not null").groupBy("order_id", "order_created_time")
    instants = instants.agg(F.count("*").alias("lines"), F.max(F.coalesce("covered", F.lit(False))).alias("any_covered"))
    so_far = Window.partitionBy("order_id").orderBy("order_created_time")
    known = instants.withColumns(
        {"lines": F.least(F.sum("lines").over(so_far), F.lit(_MOST_LINES)), "any_covered": F.max("any_covered").over(so_far)}
    )
    matched = lines.where("order_id is not null").join(known, ["order_id", "order_created_time"])
    each = matched.unionByName(lines.where("order_id is null"), allowMissingColumns=True)
    return each.withColumn("cell", F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in ("covered", "lines", "any_covered")]))


def _drawn_towards(prior: Column, strength: float) -> Column:
    return (F.col("late_lines") + prior * strength) / (F.col("all_lines") + strength)


def late_shares(lines: DataFrame, strength: float = 100.0) -> tuple[float, DataFrame, DataFrame]:
    """The share of late lines among ``lines``: of all, of each cell, and of each cell at each FC.

    ``strength`` is how many lines the wider share counts for in the narrower one.
    """
    counts = [F.count_if("late").alias("late_lines"), F.count("*").alias("all_lines")]
    total = lines.agg(*counts).first()
    overall = (total["late_lines"] + 1) / (total["all_lines"] + 2)
    at_fc = materialize(lines.groupBy("cell", "order_fc_id").agg(*counts))
    cells = at_fc.groupBy("cell").agg(F.sum("late_lines").alias("late_lines"), F.sum("all_lines").alias("all_lines"))
    cells = cells.select("cell", _drawn_towards(F.lit(overall), strength).alias("cell_share"))
    return overall, cells, at_fc.join(cells, "cell").select("cell", "order_fc_id", _drawn_towards(F.col("cell_share"), strength).alias("fc_share"))


def late_allocation_risk(events: DataFrame, cutoff) -> DataFrame:
    """Order lines created at or after ``cutoff`` with the probability that each will be late, and whether it was.

    A line is late unless the first allocation of its order comes within ten minutes of its creation. Lines
    whose ten minutes had passed before ``cutoff`` teach the model. Nothing timed after a
    line's creation affects its score. Without lines to learn from, each gets 0.5.
    """
    lines, start = line_features(events), instant(cutoff)
    created = F.col("order_created_time")
    overall, cells, at_fc = late_shares(lines.where(created < start - F.expr(f"INTERVAL {ON_TIME_MINUTES} MINUTES")))
    scored = lines.where(created >= start).join(cells, "cell", "left").join(at_fc, ["cell", "order_fc_id"], "left")
    share = F.coalesce("fc_share", "cell_share", F.lit(overall)).alias("late_probability")
    return scored.select("order_id", "order_sku_id", "order_fc_id", "order_created_time", "late", share)
