"""Stock-out spells: how long each SKU stays empty at each FC.

A spell begins at the first zero stock count after a restock (a count above
zero) and ends at the next restock; every zero count in between belongs to it.
Negative counts neither start nor end a spell.

Each zero count needs the last restock at or before it and the first restock
after it: a prefix maximum and a suffix minimum over the key's counts in time
order. Both are computed per (key, hour chunk) with range-framed windows, and
the chunks before and after are covered by a scan over per-chunk summaries
(a table of keys x chunks), so a key with a very long history is spread over
many tasks. Zero counts that share their last restock form one spell, found
with a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import epoch_seconds, lag_minutes
from stockflow.operators.events import EVENTS_CTE, of_kind
from stockflow.schema import POSITION_KEY, STOCK_UPDATE

CHUNK_SECONDS = 3600
_KEY = list(POSITION_KEY)


def stock_out_spells(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One row per spell: start, end (NULL while still empty), zero counts and minutes empty."""
    counts = (
        of_kind(events, STOCK_UPDATE)
        .where(F.col("event_time").isNotNull() & F.col("available_qty").isNotNull())
        .select(
            *_KEY,
            F.unix_micros("event_time").alias("_t"),
            F.col("available_qty"),
            F.floor(epoch_seconds("event_time") / F.lit(chunk_seconds)).cast("long").alias("_chunk"),
        )
        .withColumn("_restock", F.when(F.col("available_qty") > 0, F.col("_t")))
    )
    # Restocks per chunk, then the nearest restock in earlier and later chunks.
    summary = counts.groupBy(*_KEY, "_chunk").agg(
        F.max("_restock").alias("_last_in_chunk"), F.min("_restock").alias("_first_in_chunk")
    )
    # Looking ahead means looking back in descending order: a frame that only
    # grows is summed once, one that shrinks is summed anew for every row.
    by_chunk = Window.partitionBy(*_KEY).orderBy("_chunk")
    from_last_chunk = Window.partitionBy(*_KEY).orderBy(F.desc("_chunk"))
    carry = summary.select(
        *_KEY,
        "_chunk",
        F.max("_last_in_chunk").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
        F.min("_first_in_chunk").over(from_last_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_later"),
    )
    # Within a chunk: last restock at or before each count, first restock after it.
    in_chunk = Window.partitionBy(*_KEY, "_chunk").orderBy("_t")
    from_chunk_end = Window.partitionBy(*_KEY, "_chunk").orderBy(F.desc("_t"))
    local = counts.select(
        *_KEY,
        "_chunk",
        "_t",
        "available_qty",
        F.max("_restock").over(in_chunk.rangeBetween(Window.unboundedPreceding, 0)).alias("_local_last"),
        F.min("_restock").over(from_chunk_end.rangeBetween(Window.unboundedPreceding, -1)).alias("_local_next"),
    ).where(F.col("available_qty") == 0)
    zeros = local.join(carry, [*_KEY, "_chunk"]).select(
        *_KEY,
        "_t",
        F.greatest("_local_last", "_prior").alias("_last_restock"),
        F.coalesce("_local_next", "_later").alias("_next_restock"),
    )
    spells = zeros.groupBy(*_KEY, "_last_restock").agg(
        F.min("_t").alias("_start"),
        F.min("_next_restock").alias("_end"),
        F.count(F.lit(1)).alias("zero_reports"),
    )
    start = F.timestamp_micros("_start")
    end = F.timestamp_micros("_end")
    return spells.select(
        *_KEY,
        start.alias("spell_start"),
        end.alias("spell_end"),
        "zero_reports",
        lag_minutes(end, start).alias("minutes_out"),
    )


# Reference SQL (DuckDB dialect) for the tests: the same rule with direct lookups.
STOCK_OUT_SPELLS_SQL = "WITH " + EVENTS_CTE + """,
c AS (SELECT sku_id, fc_id, event_time AS t, available_qty AS a FROM ev
      WHERE event_type = 'STOCK_UPDATE' AND event_time IS NOT NULL AND available_qty IS NOT NULL),
z AS (SELECT z.sku_id, z.fc_id, z.t,
             (SELECT max(r.t) FROM c r WHERE r.sku_id = z.sku_id AND r.fc_id = z.fc_id AND r.a > 0
                AND r.t <= z.t) AS last_restock,
             (SELECT min(r.t) FROM c r WHERE r.sku_id = z.sku_id AND r.fc_id = z.fc_id AND r.a > 0
                AND r.t > z.t) AS next_restock
      FROM c z WHERE z.a = 0),
s AS (SELECT sku_id, fc_id, min(t) AS spell_start, min(next_restock) AS spell_end, count(*)::BIGINT AS zero_reports
      FROM z GROUP BY sku_id, fc_id, last_restock)
SELECT sku_id, fc_id, spell_start, spell_end, zero_reports,
       (floor(epoch(spell_end))::BIGINT - floor(epoch(spell_start))::BIGINT) / 60::DOUBLE AS minutes_out
FROM s
"""
