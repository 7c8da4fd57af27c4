"""Stream jobs over a message log: echo, dedupe, note-line operators, reading alerts.

Each function takes a Kafka-shaped stream (from
:func:`thermoflow.sources.kafka.read_kafka`, or any stream of the same
columns), runs it to the end of what is available with its checkpoint, and
returns the result.  Replayed positions are dropped exactly (see
:func:`thermoflow.streaming.operators.first_deliveries`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoflow.functions.status import alert_status
from thermoflow.functions.text import space_tokens, starts_with, utf16_length
from thermoflow.operators.rolling import rolling_max_latest
from thermoflow.sources.kafka import NOTES_TOPIC, READINGS_TOPIC, read_kafka_messages, utf8_text
from thermoflow.streaming.microbatch import MicroBatchJob, run_append, run_job, start_append, start_batches
from thermoflow.streaming.operators import first_deliveries, log_readings_step

ECHO_LABEL = "kafka value is"


def echo_messages(messages: DataFrame, label: str = ECHO_LABEL) -> DataFrame:
    """Each message as labelled text; a null value prints ``null``."""
    text = F.concat(F.lit(f"{label}:> "), F.coalesce(utf8_text("value"), F.lit("null")))
    return messages.select("topic", "partition", "offset", text.alias("text"))


def kafka_echo(spark: SparkSession, messages: DataFrame, name: str = "kafka_echo_job", restarts: int = 0) -> DataFrame:
    """Run the echo of a message stream into the file sink; replays are kept."""
    return run_append(spark, echo_messages(messages), name, restarts=restarts)


def note_lines(fresh: DataFrame, topic: str = NOTES_TOPIC) -> DataFrame:
    """Decoded non-null note lines with ``partition, offset``."""
    return (
        fresh.where(F.col("topic") == topic)
        .where(F.col("value").isNotNull())
        .select("partition", "offset", utf8_text("value").alias("line"))
    )


def notes_prefix(fresh: DataFrame, prefix: str = "ops_note") -> DataFrame:
    return note_lines(fresh).where(starts_with(F.col("line"), prefix))


def notes_tokens(fresh: DataFrame) -> DataFrame:
    exploded = note_lines(fresh).select(
        "partition", "offset", F.posexplode(space_tokens(F.col("line"))).alias("_pos", "token")
    )
    return exploded.select("partition", "offset", (F.col("_pos") + 1).cast("int").alias("token_no"), "token")


def notes_length(fresh: DataFrame) -> DataFrame:
    return note_lines(fresh).select("partition", "offset", utf16_length(F.col("line")).alias("length"))


NOTE_OPERATORS = {"prefix": notes_prefix, "tokens": notes_tokens, "length": notes_length}


def dedupe_log(spark: SparkSession, messages: DataFrame, name: str = "stream_dedupe_kafka", restarts: int = 0) -> DataFrame:
    """Pass each log position once, across micro-batches and restarts."""
    return run_append(spark, first_deliveries(messages), name, restarts=restarts)


def note_stream(
    spark: SparkSession, messages: DataFrame, operator: str, name: str, restarts: int = 0
) -> DataFrame:
    """Deduplicate, decode and apply a note-line operator (prefix, tokens or length)."""
    fresh = first_deliveries(messages.where(F.col("topic") == NOTES_TOPIC))
    return run_append(spark, NOTE_OPERATORS[operator](fresh), name, restarts=restarts)


def reading_stream(
    spark: SparkSession, messages: DataFrame, name: str, restarts: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and parse reading messages; return (readings, quarantine)."""
    fresh = first_deliveries(messages.where(F.col("topic") == READINGS_TOPIC))
    job = run_job(spark, fresh, log_readings_step(), name, (), restarts=restarts)
    return job.read_output(spark, "readings"), job.read_output(spark, "quarantine")


def running_maximum(readings: DataFrame) -> DataFrame:
    """Each sensor's running maximum in log order over the readings a stream has stored.

    It is computed when the stored readings are read: a message with a lower
    offset can arrive late and change the rows after it.
    """
    return rolling_max_latest(readings, order=["partition", "offset"])


def reading_alerts(readings: DataFrame) -> DataFrame:
    """High or low alert for each parsed reading message."""
    return readings.select(
        "partition", "offset", "sensor_id", "temperature", alert_status(F.col("temperature")).alias("status")
    )


# ---------------------------------------------------------------------------
# Long-running jobs on a live topic: they return the running query.


def start_kafka_echo(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group_id: str,
    output_path: str,
    checkpoint: str,
    starting_offsets: str = "earliest",
) -> StreamingQuery:
    """Echo a topic's values as labelled text until stopped.

    The checkpoint makes a restarted query resume after the last written
    message; output is Spark's exactly-once file sink.
    """
    messages = read_kafka_messages(spark, bootstrap_servers, topic, starting_offsets, group_id)
    return start_append(echo_messages(messages), output_path, checkpoint)


def start_kafka_ingest(
    spark: SparkSession,
    bootstrap_servers: str,
    output_root: str,
    checkpoint: str,
    topic: str = READINGS_TOPIC,
    starting_offsets: str = "earliest",
) -> tuple[StreamingQuery, MicroBatchJob]:
    """Ingest reading messages into a readings table and a quarantine table until stopped.

    Replays are dropped; tables are ``output_root/out/readings`` and
    ``output_root/out/quarantine``, one folder per micro-batch.
    """
    messages = read_kafka_messages(spark, bootstrap_servers, topic, starting_offsets)
    job = MicroBatchJob(output_root, log_readings_step())
    return start_batches(first_deliveries(messages), job, checkpoint), job
