"""Column expressions used across operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from stockflow.functions.numbers import (
    atp_from,
    half_up_mean_minutes,
    half_up_rate,
    is_mismatch,
    is_negative,
)
from stockflow.functions.time import (
    bucket_bounds,
    epoch_seconds,
    in_window,
    instant,
    interval_seconds,
    iso_utc_text,
    lag_minutes,
    parse_event_time,
    text_time_prefilter,
    utc_date,
)

__all__ = [
    "atp_from",
    "bucket_bounds",
    "epoch_seconds",
    "half_up_mean_minutes",
    "half_up_rate",
    "in_window",
    "instant",
    "interval_seconds",
    "is_mismatch",
    "is_negative",
    "iso_utc_text",
    "lag_minutes",
    "parse_event_time",
    "text_time_prefilter",
    "utc_date",
]
