"""Message-log (Kafka) input: subscription options and value decoding.

Spark's Kafka source yields ``key, value, topic, partition, offset,
timestamp, timestampType``.  Everything after the read works on any frame of
that shape, batch or streaming, so a table holding captured messages goes
through the same code as a live topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.columns import as_column

READINGS_TOPIC = "sensor.readings.raw"
NOTES_TOPIC = "notes.text"

# Most messages one streaming micro-batch takes, over all partitions, so that
# a backlog (a first start from "earliest", or a restart after an outage) is
# worked off in bounded micro-batches instead of one that holds all of it.
MAX_OFFSETS_PER_TRIGGER = 50_000_000


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    extra: Mapping[str, str] | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``format("kafka")`` subscribing to one topic by name.

    Progress is kept in the query checkpoint; ``starting_offsets`` only
    applies to a query that has none.  ``group_id`` sets the consumer group
    the connector reports as; ``max_offsets_per_trigger`` caps the messages
    of one streaming micro-batch (the rest follow in later ones).
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if extra:
        opts.update(extra)
    return opts


def read_kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    streaming: bool = True,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` and return its raw messages (``timestamp_type`` named so).

    Needs Spark's Kafka connector on the classpath.  A stream takes at most
    ``MAX_OFFSETS_PER_TRIGGER`` messages per micro-batch unless ``extra``
    says otherwise; a batch read takes everything.
    """
    reader = spark.readStream if streaming else spark.read
    cap = MAX_OFFSETS_PER_TRIGGER if streaming else None
    opts = kafka_options(bootstrap_servers, topic, starting_offsets, group_id, extra, cap)
    return normalize_messages(reader.format("kafka").options(**opts).load())


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    streaming: bool = True,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` and return its messages as text lines.

    The result has ``topic, partition, offset, line`` with keys dropped.
    """
    raw = read_kafka_messages(spark, bootstrap_servers, topic, starting_offsets, group_id, streaming, extra)
    return message_lines(raw)


def utf8_text(value) -> Column:
    """Bytes decoded as UTF-8; each maximal invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(as_column(value).cast("string"))


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Rename ``timestampType`` to ``timestamp_type`` when the frame uses Spark's name."""
    if "timestampType" in messages.columns and "timestamp_type" not in messages.columns:
        return messages.withColumnRenamed("timestampType", "timestamp_type")
    return messages


def message_lines(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, line`` with the value decoded; keys dropped.

    A null value (a tombstone) gives a null line.
    """
    return messages.select("topic", "partition", "offset", utf8_text("value").alias("line"))


def topic_lines(messages: DataFrame, topic: str) -> DataFrame:
    """Decoded non-null lines of one topic, with ``partition`` and ``offset``."""
    return (
        messages.where(F.col("topic") == topic)
        .where(F.col("value").isNotNull())
        .select("partition", "offset", utf8_text("value").alias("line"))
    )
