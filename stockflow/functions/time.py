"""Time parsing and formatting that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an event time: date, 'T' or one space, time with an
# optional fraction, then 'Z', a numeric offset, or nothing (read as UTC).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; any other shape or an impossible date gives NULL.

    Text without a zone is read as UTC by appending ``Z``, so the result never
    depends on ``spark.sql.session.timeZone``.
    """
    s = _col(text)
    # Once the shape matches, a zone is present exactly when the text ends in
    # 'Z' or has a sign six characters from the end; plain string tests are
    # cheaper than a second regular expression.
    has_zone = (F.substring(s, -1, 1) == "Z") | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(zoned))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, fractions dropped."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int"))


def lag_minutes(later: Column | str, earlier: Column | str) -> Column:
    """Difference of whole epoch seconds divided by 60; NULL if either side is NULL."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(60.0)


def bucket_bounds(ts: Column | str, minutes: int) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned bucket of ``minutes`` holding ``ts``.

    Buckets are half-open: the start is included and the end excluded. This is
    the same bucketing as ``F.window(ts, f"{minutes} minutes")`` but is a plain
    projection, so it works on any column and needs no struct.
    """
    width = minutes * 60
    start_s = F.floor(epoch_seconds(ts) / F.lit(width)) * F.lit(width)
    start = F.timestamp_seconds(start_s)
    end = F.timestamp_seconds(start_s + F.lit(width))
    return start, end


def iso_utc_text(ts: Column | str) -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss`` plus a fraction only when there is one, then ``Z``.

    The fraction keeps its significant digits (microseconds at most).
    """
    t = _col(ts)
    secs = epoch_seconds(t)
    whole = F.timestamp_seconds(secs)
    micros = F.unix_micros(t) - secs * F.lit(1_000_000)
    base = F.concat(
        F.date_format(F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad(F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / F.lit(60)).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0"),
    )
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    text = F.when(micros == 0, F.concat(base, F.lit("Z"))).otherwise(
        F.concat(base, F.lit("."), fraction, F.lit("Z"))
    )
    return F.when(whole.isNotNull(), text)


# Reporting instants and trailing windows.

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(span) -> int:
    """Seconds in ``span``: a ``timedelta``, a number of seconds, or text like ``"15 minutes"``."""
    if isinstance(span, dt.timedelta):
        return int(span.total_seconds())
    if isinstance(span, (int, float)):
        return int(span)
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", str(span))
    if not m:
        raise ValueError(f"cannot read a time span from {span!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def instant(as_of) -> Column:
    """A timestamp literal from ISO-8601 text or a ``datetime`` (naive means UTC)."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.lit(as_of)
    return parse_event_time(F.lit(str(as_of)))


def _as_datetime(as_of) -> dt.datetime | None:
    if isinstance(as_of, dt.datetime):
        return as_of if as_of.tzinfo is None else as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    try:
        parsed = dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed if parsed.tzinfo is None else parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def text_time_prefilter(text_col: str, as_of, span=None) -> Column:
    """A filter on raw ``event_ts`` text that keeps every row whose parsed time can lie in the window.

    Accepted timestamps start with their local date, which is within one day
    of the UTC date, so comparing the text with dates one day wider than the
    window is a safe superset. Unlike the parsed time, this predicate reaches
    the Parquet scan and lets row-group statistics skip data outside the
    window. ``span=None`` bounds only the upper end. Returns ``True`` when
    ``as_of`` cannot be read here.
    """
    end = _as_datetime(as_of)
    if end is None:
        return F.lit(True)
    text = F.col(text_col)
    cond = text < F.lit((end.date() + dt.timedelta(days=2)).isoformat())
    if span is not None:
        start = end - dt.timedelta(seconds=interval_seconds(span))
        cond = cond & (text >= F.lit((start.date() - dt.timedelta(days=1)).isoformat()))
    return cond


def in_window(col: str | Column, as_of, span) -> Column:
    """``as_of - span < col <= as_of``; a NULL time is outside."""
    c = F.col(col) if isinstance(col, str) else col
    end = instant(as_of)
    start = end - F.expr(f"INTERVAL {interval_seconds(span)} SECONDS")
    return (c > start) & (c <= end)
