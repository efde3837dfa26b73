"""JSON Lines event logs: parsing with the fixed schema, error reports and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from stockflow.functions import iso_utc_text, parse_event_time
from stockflow.operators.events import event_time_sql, normalize_events
from stockflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, NORMALIZED_EVENT_COLUMNS, QUANTITY_COLUMNS

_BLANK = r"^\s*$"
# The integer fields read as text, to tell a JSON integer from other values.
_QUANTITY_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in QUANTITY_COLUMNS])
# Integers of up to 64 bits parse here whatever the range of the field; quoted digits don't.
_QUANTITY_LONG_SCHEMA = StructType([StructField(c, LongType(), True) for c in QUANTITY_COLUMNS])
_MARKER = "_end_of_line_"
FILE_LINES = 1_000_000
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(text: Column | str) -> Column:
    """Empty or white-space-only text."""
    c = F.col(text) if isinstance(text, str) else text
    return c.rlike(_BLANK)


def parse_event_json(text: Column | str) -> Column:
    """Struct of the twelve event fields parsed from JSON text.

    Fields are taken by exact key; missing keys and values of the wrong JSON
    type (text or fractions in an integer field) give NULL while the other
    fields are kept. Text that is not exactly one JSON object gives NULL.

    Spark's parser stops at the end of the first value and ignores what
    follows. So the text is parsed as the first element of an array that closes with a
    marker of our own: only a single value lets the marker come second.
    """
    c = F.col(text) if isinstance(text, str) else text
    closed = F.concat(F.lit("["), c, F.lit(f',{{"{_MARKER}":1}}]'))
    found = F.from_json(closed, ArrayType(StructType([*EVENT_SCHEMA.fields, StructField(_MARKER, IntegerType())])), _STRICT)
    return F.when((F.size(found) == 2) & (found[1][_MARKER] == 1), found[0].dropFields(_MARKER))


def parse_lines(lines: DataFrame, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a column of JSON lines into event rows; blank lines give no row.

    ``keep`` lists columns carried through (such as file name and line number).
    """
    c = F.col(text_col)
    return normalize_events(
        lines.where(~c.rlike(_BLANK)).select(*keep, parse_event_json(c).alias("_e")).select(*keep, "_e.*")
    )


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Typed event rows from stored lines ``(source_file, line_no, line_text)``."""
    return parse_lines(lines, "line_text", ("source_file", "line_no")).select(
        "source_file", "line_no", *NORMALIZED_EVENT_COLUMNS
    )


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as normalized events with the fixed twelve-field schema.

    Files are read as text and every line parsed with one JSON parser, so a
    line that is an array or a bare value becomes an all-NULL row just as in
    :func:`parse_event_lines`, rather than being expanded or dropped.
    """
    return parse_lines(spark.read.text(path), "value").select(*NORMALIZED_EVENT_COLUMNS)


def event_line_errors(lines: DataFrame) -> DataFrame:
    """Per file: total, blank, unparseable, unreadable-time and wrongly typed lines."""
    text = F.col("line_text")
    parsed = lines.select(
        "source_file",
        text.rlike(_BLANK).alias("_blank"),
        parse_event_json(text).alias("_e"),
        F.from_json(text, _QUANTITY_TEXT_SCHEMA).alias("_typed"),
        F.from_json(text, _QUANTITY_LONG_SCHEMA).alias("_long"),
        text.alias("_text"),
    )
    is_object = F.col("_e").isNotNull()
    type_error = F.lit(False)
    for c in QUANTITY_COLUMNS:
        # Integers beyond 64 bits are told from quoted digits by the text itself.
        huge = F.col(f"_typed.{c}").rlike(r"^-?\d{19,}$") & F.col("_text").rlike(rf'"{c}"\s*:\s*-?\d')
        type_error = type_error | (F.col(f"_typed.{c}").isNotNull() & F.col(f"_long.{c}").isNull() & ~huge)
    classified = parsed.select(
        "source_file",
        "_blank",
        (~F.col("_blank") & ~is_object).alias("_unparseable"),
        (~F.col("_blank") & is_object & parse_event_time(F.col("_e.event_ts")).isNull()).alias(
            "_bad_time"
        ),
        (~F.col("_blank") & is_object & type_error).alias("_type_error"),
    )
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.count_if("_unparseable").alias("unparseable_lines"),
        F.count_if("_bad_time").alias("bad_time_lines"),
        F.count_if("_type_error").alias("type_error_lines"),
    )


def export_columns(events: DataFrame) -> DataFrame:
    """The twelve event fields plus ISO-8601 UTC ``event_time`` text and ``yyyy-MM-dd`` ``event_date``."""
    return iso_text_columns(events.select(*EVENT_COLUMNS, "event_time", "event_date"))


def iso_text_columns(df: DataFrame) -> DataFrame:
    """Timestamps as ISO-8601 UTC text (fraction only when present) and dates as ``yyyy-MM-dd``."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, TimestampType):
            cols.append(iso_utc_text(field.name).alias(field.name))
        elif isinstance(field.dataType, DateType):
            cols.append(F.date_format(field.name, "yyyy-MM-dd").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "gzip") -> None:
    """Write rows (events or metric rows) as JSON Lines.

    Every key is present and NULL is written as JSON null; timestamps become
    ISO-8601 UTC text, whatever the session time zone.

    Files are compressed, as the keys repeated on every line take most of the space; ``compression="none"`` writes
    plain text. A compressed file is read by one task, so none holds more than ``FILE_LINES`` lines.
    """
    options = {"ignoreNullFields": "false", "compression": compression, "maxRecordsPerFile": FILE_LINES}
    iso_text_columns(df).write.mode(mode).options(**options).json(path)


def to_json_lines(df: DataFrame) -> DataFrame:
    """Each row as one JSON object text with explicit nulls, in column ``line``."""
    return df.select(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("line")
    )


# Reference SQL (DuckDB dialect) for the tests: JSON fields by exact key, an
# integer field only from a JSON integer, all fields NULL for a non-object.
def _json_fields_sql(j: str) -> str:
    strings = ("event_type", "event_ts", "sku_id", "fc_id", "region", "order_id")
    tail = ("inventory_snapshot_id", "reason")
    parts = [f"json_extract_string({j}, '$.{c}') AS {c}" for c in strings]
    parts += [
        f"CASE WHEN json_type({j}, '$.{c}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract_string({j}, '$.{c}') AS INTEGER) END AS {c}"
        for c in QUANTITY_COLUMNS
    ]
    parts += [f"json_extract_string({j}, '$.{c}') AS {c}" for c in tail]
    return ",\n       ".join(parts)


def json_object_sql(text: str) -> str:
    """DuckDB expression: ``text`` when it is one JSON object, else NULL."""
    return (
        f"CASE WHEN json_valid({text}) THEN "
        f"(CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END) END"
    )


def parsed_json_sql(source: str, text: str, keep: str) -> str:
    """SQL selecting ``keep`` plus the normalized event fields parsed from ``text`` of ``source``."""
    return f"""
SELECT *, CAST(event_time AS DATE) AS event_date FROM (
  SELECT *, {event_time_sql('event_ts')} AS event_time FROM (
    SELECT {keep},
       {_json_fields_sql("coalesce(j, '{}')")}
    FROM (SELECT *, {json_object_sql(text)} AS j FROM {source})))
"""


PARSE_EVENT_LINES_SQL = parsed_json_sql(
    r"(SELECT * FROM event_lines WHERE NOT regexp_full_match(line_text, '\s*'))",
    "line_text",
    "source_file, line_no",
)


def _line_errors_sql() -> str:
    j = "coalesce(j, '{}')"
    wrong = " OR ".join(
        f"coalesce(json_type({j}, '$.{c}') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)"
        for c in QUANTITY_COLUMNS
    )
    return rf"""
WITH l AS (
  SELECT source_file, regexp_full_match(line_text, '\s*') AS blank, {json_object_sql('line_text')} AS j
  FROM event_lines),
c AS (
  SELECT source_file, blank, NOT blank AND j IS NULL AS unparseable,
         NOT blank AND j IS NOT NULL
           AND ({event_time_sql(f"json_extract_string({j}, '$.event_ts')")}) IS NULL AS bad_time,
         NOT blank AND j IS NOT NULL AND ({wrong}) AS type_error
  FROM l)
SELECT source_file, count(*)::BIGINT AS total_lines, count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
       count(*) FILTER (WHERE unparseable)::BIGINT AS unparseable_lines,
       count(*) FILTER (WHERE bad_time)::BIGINT AS bad_time_lines,
       count(*) FILTER (WHERE type_error)::BIGINT AS type_error_lines
FROM c GROUP BY source_file
"""


EVENT_LINE_ERRORS_SQL = _line_errors_sql()
