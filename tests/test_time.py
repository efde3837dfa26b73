"""The event-time parser against a plain-Python reading of the same rule."""

import datetime as dt
import random
import re

from stockflow.functions import iso_utc_text, parse_event_time, utc_date

SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def reference(text):
    """UTC instant of ``text`` by the documented rule, or None."""
    if text is None or not SHAPE.fullmatch(text):
        return None
    zone = dt.timezone.utc
    body = text
    if text.endswith("Z"):
        body = text[:-1]
    elif re.search(r"[+-]\d{2}:\d{2}$", text):
        sign = 1 if text[-6] == "+" else -1
        zone = dt.timezone(sign * dt.timedelta(hours=int(text[-5:-3]), minutes=int(text[-2:])))
        body = text[:-6]
    date, time = body[:10], body[11:]
    frac = 0
    if "." in time:
        time, digits = time.split(".")
        frac = int((digits + "000000")[:6])
    try:
        local = dt.datetime(
            int(date[:4]), int(date[5:7]), int(date[8:10]), int(time[:2]), int(time[3:5]), int(time[6:8]), frac, zone
        )
    except ValueError:
        return None
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _random_text(rng):
    y = rng.choice([1999, 2024, 2026, 2028])
    parts = [
        f"{y:04d}-{rng.randrange(0, 14):02d}-{rng.randrange(0, 33):02d}",
        rng.choice(["T", " ", "T", "t", "_"]),
        f"{rng.randrange(0, 26):02d}:{rng.randrange(0, 61):02d}:{rng.randrange(0, 61):02d}",
        rng.choice(["", "", ".5", ".123", ".123456", ".1234567"]),
        rng.choice(["Z", "", "+02:00", "-05:00", "+14:00", "-0200", "z"]),
    ]
    text = "".join(parts)
    return rng.choice([text, text, text, " " + text, text[:-1], "N/A", ""])


def test_parser_matches_the_rule_on_random_text(spark):
    rng = random.Random(11)
    texts = [_random_text(rng) for _ in range(3000)] + [None, "0000-00-00T00:00:00Z", "2026-13-45T99:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_event_time("t").alias("v")).collect()}
    for text in set(texts):
        assert got[text] == reference(text), text


def test_utc_date_and_iso_text_invert_parsing(spark):
    df = spark.createDataFrame(
        [("2026-03-04T23:30:00-02:00",), ("2026-03-04 08:15:00.250",), ("2026-12-31T23:59:59.999999Z",)], "t string"
    )
    rows = df.select(
        utc_date(parse_event_time("t")).alias("d"), iso_utc_text(parse_event_time("t")).alias("s")
    ).collect()
    assert [(r.d, r.s) for r in rows] == [
        (dt.date(2026, 3, 5), "2026-03-05T01:30:00Z"),
        (dt.date(2026, 3, 4), "2026-03-04T08:15:00.25Z"),
        (dt.date(2026, 12, 31), "2026-12-31T23:59:59.999999Z"),
    ]
