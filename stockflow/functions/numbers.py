"""Quantity rules and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A position is inconsistent when on-hand, ATP and reserved units disagree by
# more than this many units.
MISMATCH_TOLERANCE = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_long(c: Column | str) -> Column:
    return _col(c).cast("long")


def is_negative(available: Column | str = "available_qty") -> Column:
    """On-hand below zero; a NULL level is not negative (never NULL itself)."""
    return F.coalesce(_col(available) < 0, F.lit(False))


def is_mismatch(
    available: Column | str = "available_qty",
    atp: Column | str = "atp_qty",
    allocated: Column | str = "allocated_qty",
    tolerance: int = MISMATCH_TOLERANCE,
) -> Column:
    """``abs(available - atp - allocated) > tolerance`` with NULLs read as 0.

    The arithmetic runs on 64-bit integers so extreme 32-bit inputs cannot overflow.
    """
    gap = (
        F.coalesce(_as_long(available), F.lit(0))
        - F.coalesce(_as_long(atp), F.lit(0))
        - F.coalesce(_as_long(allocated), F.lit(0))
    )
    return F.abs(gap) > F.lit(tolerance)


def atp_from(available: Column | str, allocated: Column | str) -> Column:
    """Available to promise: ``max(available - allocated, 0)`` in 64-bit; NULL if an input is NULL."""
    return F.greatest(_as_long(available) - _as_long(allocated), F.lit(0).cast("long"))


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division of 64-bit values, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", numerator, denominator)


def half_up_rate(hits: Column | str, total: Column | str) -> Column:
    """``100 * hits / total`` rounded half up to 2 decimals as if computed exactly.

    Integer arithmetic gives the exact rounding (1 of 32 is 3.13, not 3.12 as a
    binary double would round). NULL when ``total`` is 0 or NULL.
    """
    h = _as_long(hits)
    n = _as_long(total)
    hundredths = int_div(h * F.lit(20000) + n, n * F.lit(2))
    return F.when(n > 0, hundredths / F.lit(100.0))


def half_up_mean_minutes(sum_seconds: Column | str, count: Column | str) -> Column:
    """Mean of ``count`` lags given their total in whole seconds, in minutes.

    Rounded half away from zero to 2 decimals as if computed exactly:
    ``sign(s) * floor((10|s| + 3n) / 6n) / 100``. NULL when ``count`` is 0.
    """
    s = _as_long(sum_seconds)
    n = _as_long(count)
    magnitude = int_div(F.abs(s) * F.lit(10) + n * F.lit(3), n * F.lit(6))
    signed = F.when(s < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, signed / F.lit(100.0))
