"""Message-log operators: drop replayed messages, parse reading messages.

After a consumer restart a log re-delivers a run of earlier messages as exact
copies.  A message is identified by its position ``(topic, partition,
offset)``, so keeping one row per position removes the replays and nothing
else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.readings import ParsedReadings, split_readings
from thermoflow.sources.kafka import READINGS_TOPIC, utf8_text

POSITION = ["topic", "partition", "offset"]


def dedupe_positions(messages: DataFrame, position=POSITION) -> DataFrame:
    """One row per log position.

    Copies at one position are identical, so any of them may be kept.  The
    shuffle is keyed by the full position, so one busy partition of the log
    still spreads over many tasks.
    """
    return messages.dropDuplicates(list(position))


def reading_messages(messages: DataFrame, topic: str = READINGS_TOPIC) -> ParsedReadings:
    """Parse the deduplicated values of ``topic`` into readings.

    ``good`` has ``partition, offset, sensor_id, ts_ms, temperature``; ``bad``
    has ``partition, offset, line, reason`` (a null value is ``null_value``).
    """
    one_topic = messages.where(F.col("topic") == topic)
    lines = dedupe_positions(one_topic, ["partition", "offset"]).select(
        "partition", "offset", utf8_text("value").alias("line")
    )
    return split_readings(lines, position=["partition", "offset"])
