"""Event-topic messages: decode, encode, publish, and checks on keys and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import epoch_seconds
from stockflow.operators.events import normalize_events
from stockflow.schema import EVENT_COLUMNS, EVENT_TOPIC, NORMALIZED_EVENT_COLUMNS
from stockflow.sources.jsonl import parse_event_json, parsed_json_sql

# Messages that reach the broker this many seconds after their event time are late.
LATE_AFTER_SECONDS = 15 * 60
MESSAGE_ID = ("kafka_partition", "kafka_offset")


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = EVENT_TOPIC,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to the event topic as a stream, in the library's message shape.

    Needs the Kafka connector on the classpath. Columns are renamed to
    ``topic, kafka_partition, kafka_offset, broker_ts, message_key, message_value``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset); a message listed twice is kept once."""
    return messages.dropDuplicates(list(MESSAGE_ID))


def decode_values(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_ID) -> DataFrame:
    """Parse each message value (UTF-8 JSON) into normalized event columns.

    A NULL value or one that is not a JSON object gives all event fields NULL.
    Works on batch and streaming frames alike.
    """
    parsed = messages.select(
        *keep, parse_event_json(F.col("message_value").cast("string")).alias("_e")
    ).select(*keep, "_e.*")
    return normalize_events(parsed)


def decode_event_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages decoded into typed event rows keyed by partition and offset."""
    return decode_values(distinct_messages(messages)).select(*MESSAGE_ID, *NORMALIZED_EVENT_COLUMNS)


def expected_key(key_field: str = "order_id"):
    """The keying rule: the field as text, or no key when it is NULL or empty."""
    return F.nullif(F.col(key_field).cast("string"), F.lit(""))


def encode_messages(events: DataFrame, key_field: str = "order_id") -> DataFrame:
    """Each event as ``message_key`` (UTF-8 of the key field, or NULL) and ``message_value``.

    The value is the twelve-field JSON object with NULL fields written as JSON null.
    """
    value = F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"})
    return events.select(
        F.encode(expected_key(key_field), "UTF-8").alias("message_key"),
        F.encode(value, "UTF-8").alias("message_value"),
    )


def publish(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str = EVENT_TOPIC,
    max_events: int | None = None,
    **options: str,
) -> None:
    """Write encoded messages to the topic, acknowledged by all in-sync replicas.

    ``max_events`` bounds a trial run; unset publishes every message. Needs the
    Kafka connector on the classpath.
    """
    if max_events is not None:
        messages = messages.limit(max_events)
    writer = (
        messages.select(F.col("message_key").alias("key"), F.col("message_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def message_key_mismatch(messages: DataFrame, key_field: str = "order_id") -> DataFrame:
    """Distinct messages whose key breaks the keying rule (the order id, or no key)."""
    decoded = decode_values(
        distinct_messages(messages), keep=(*MESSAGE_ID, "message_key")
    ).select(*MESSAGE_ID, F.col("message_key").cast("string").alias("message_key"), key_field)
    return decoded.where(~F.col("message_key").eqNullSafe(expected_key(key_field))).select(
        *MESSAGE_ID, "message_key", F.col(key_field).alias("order_id")
    )


def late_message_report(messages: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per decoded FC: messages, how many reached the broker late, and the worst delay in seconds."""
    decoded = decode_values(distinct_messages(messages), keep=(*MESSAGE_ID, "broker_ts"))
    delay = epoch_seconds("broker_ts") - epoch_seconds("event_time")
    return (
        decoded.select("fc_id", delay.alias("_delay"))
        .groupBy("fc_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_delay") > late_after_seconds).alias("late_messages"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


# Reference SQL (DuckDB dialect) for the tests.
_DISTINCT_MESSAGES = """(SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, message_key,
                          decode(message_value) AS value_text FROM event_messages)"""

DECODE_EVENT_MESSAGES_SQL = parsed_json_sql(_DISTINCT_MESSAGES, "value_text", "kafka_partition, kafka_offset")

MESSAGE_KEY_MISMATCH_SQL = (
    "WITH d AS ("
    + parsed_json_sql(_DISTINCT_MESSAGES, "value_text", "kafka_partition, kafka_offset, message_key")
    + """)
SELECT kafka_partition, kafka_offset, decode(message_key) AS message_key, order_id
FROM d
WHERE decode(message_key) IS DISTINCT FROM nullif(order_id, '')
"""
)

LATE_MESSAGE_REPORT_SQL = (
    "WITH d AS ("
    + parsed_json_sql(_DISTINCT_MESSAGES, "value_text", "kafka_partition, kafka_offset, broker_ts")
    + """), x AS (
  SELECT fc_id, floor(epoch(broker_ts))::BIGINT - floor(epoch(event_time))::BIGINT AS delay FROM d)
SELECT fc_id, count(*)::BIGINT AS messages, count(*) FILTER (WHERE delay > 900)::BIGINT AS late_messages,
       max(delay)::BIGINT AS max_delay_seconds
FROM x GROUP BY fc_id
"""
)
