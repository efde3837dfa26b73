"""Fixed schemas and names shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five event kinds, spelled exactly as producers write them.
STOCK_UPDATE = "STOCK_UPDATE"
ORDER_CREATED = "ORDER_CREATED"
ALLOCATED = "ALLOCATED"
BACKORDERED = "BACKORDERED"
INVENTORY_ADJUSTMENT = "INVENTORY_ADJUSTMENT"
EVENT_KINDS = (STOCK_UPDATE, ORDER_CREATED, ALLOCATED, BACKORDERED, INVENTORY_ADJUSTMENT)

# Reasons written on backorders and adjustments.
INSUFFICIENT_ATP = "INSUFFICIENT_ATP"
CYCLE_COUNT = "CYCLE_COUNT"

# The event record. Producers declare the first five fields NOT NULL, but
# readers cannot enforce that, so every field is nullable here.
EVENT_SCHEMA = StructType(
    [
        StructField("event_type", StringType(), True),
        StructField("event_ts", StringType(), True),
        StructField("sku_id", StringType(), True),
        StructField("fc_id", StringType(), True),
        StructField("region", StringType(), True),
        StructField("order_id", StringType(), True),
        StructField("qty", IntegerType(), True),
        StructField("available_qty", IntegerType(), True),
        StructField("allocated_qty", IntegerType(), True),
        StructField("atp_qty", IntegerType(), True),
        StructField("inventory_snapshot_id", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)
QUANTITY_COLUMNS = ("qty", "available_qty", "allocated_qty", "atp_qty")

# Normalized events carry two derived columns after the twelve fields.
NORMALIZED_EVENT_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + [
        StructField("event_time", TimestampType(), True),
        StructField("event_date", DateType(), True),
    ]
)
NORMALIZED_EVENT_COLUMNS = tuple(f.name for f in NORMALIZED_EVENT_SCHEMA.fields)

# Grouping key of the per-location metric tables.
GROUP_KEY = ("sku_id", "fc_id", "region")
# Key of one stock position.
POSITION_KEY = ("sku_id", "fc_id")

# Stock-count extract: eight columns in this order.
SNAPSHOT_SCHEMA = StructType(
    [
        StructField("inventory_snapshot_id", StringType(), True),
        StructField("event_ts", StringType(), True),
        StructField("sku_id", StringType(), True),
        StructField("fc_id", StringType(), True),
        StructField("region", StringType(), True),
        StructField("available_qty", IntegerType(), True),
        StructField("allocated_qty", IntegerType(), True),
        StructField("atp_qty", IntegerType(), True),
    ]
)
SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT_SCHEMA.fields)

# Topic messages in the shape the library works with. ``read_kafka`` renames
# the Kafka source's columns into this shape.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("kafka_partition", IntegerType(), True),
        StructField("kafka_offset", LongType(), True),
        StructField("broker_ts", TimestampType(), True),
        StructField("message_key", BinaryType(), True),
        StructField("message_value", BinaryType(), True),
    ]
)

# Raw JSON Lines as stored line by line.
EVENT_LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line_text", StringType(), True),
    ]
)

# Default topic name of the event stream.
EVENT_TOPIC = "inventory_events"
