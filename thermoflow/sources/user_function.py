"""A stream of whatever a user's own function supplies.

The function reads a device, an interface or a file format that only it
knows.  Spark asks it for ranges of positions, on executors and in parallel,
and remembers the last one in the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

from thermoflow.shipping import ship_executor_code
from thermoflow.sources.custom import RangeStreamReader, SeqSlice


def stream_function(
    spark: SparkSession,
    read: Callable[[int, int], Iterable],
    latest: Callable[[], int | None],
    schema: str,
    first: int = 0,
    per_batch: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """The rows that ``read(low, high)`` supplies for every range of positions, as a stream.

    Positions are whole numbers from ``first`` to ``latest()``, which may grow
    (None: nothing yet).  Both ends of a range count.  A call may supply no,
    one or many rows, as tuples or Arrow record batches, and must supply the
    same ones when asked again: a lost task or a restart repeats its range.
    A micro-batch takes up to ``per_batch`` positions (None: all there are).
    """
    name = f"user_function_{uuid.uuid4().hex}"

    class Reader(RangeStreamReader):
        span = per_batch

        def _bounds(self):
            newest = latest()
            return None if newest is None or newest < first else (first, newest)

        def initialOffset(self):
            return {"seq": first - 1}

        def _pieces(self, low, high):
            step = max(1, -(-(high - low + 1) // num_partitions))
            return [SeqSlice(start, min(high, start + step - 1)) for start in range(low, high + 1, step)]

        def read(self, piece):
            return iter(read(piece.low, piece.high) if piece.low <= piece.high else ())

    class Source(DataSource):
        @classmethod
        def name(cls):
            return name

        def streamReader(self, schema):
            return Reader()

    ship_executor_code()
    spark.dataSource.register(Source)
    return spark.readStream.format(name).schema(schema).load()
