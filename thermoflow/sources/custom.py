"""A user-defined, replayable source that serves a table in ranges of its order column.

``SeqRangeDataSource`` (format name ``seq_range``) reads a Parquet table on the
executors, one input partition per slice of the order column.  As a batch
source it splits the whole range; as a stream source its offsets are values
of the order column and each micro-batch serves the next range, so a query can
stop and resume from its checkpoint and see every row exactly once.

Options:

- ``path``: the Parquet table (a file or a folder of files).
- ``orderColumn``: a bigint column, unique within the table (default ``seq``).
- ``numPartitions``: input partitions per read; unset means one per
  ``PARTITION_BYTES`` of data, and at least 8.
- ``seqPerBatch``: width of the order range served per micro-batch; unset
  means everything available.
- ``where``: comparisons ``[column, operator, number]`` as JSON that rows must
  pass; set by ``stream_seq_range(..., where=...)`` for one reader alone.

The table may lie on local disk or in any store that Arrow reads (``s3``,
``hdfs``, ``gs``, ``abfs``).

The range bounds come from Parquet footer statistics, so the driver never
scans the data; each task reads only the row groups whose statistics overlap
its slice.  Tables written in arrival order therefore read with little
overlap between tasks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT_NAME = "seq_range"
PARTITION_BYTES = 256 * 1024 * 1024
LEAST_PARTITIONS = 8


@dataclass
class SeqSlice(InputPartition):
    """Rows whose order value lies in ``[low, high]``, read from ``files`` only."""

    low: int
    high: int
    files: tuple = ()


def _dataset(path: str, files: Sequence[str] = ()):
    import pyarrow.dataset as ds
    from pyarrow import fs

    if ":/" in path:
        store, place = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    else:
        store, place = fs.LocalFileSystem(), path
    return ds.dataset(list(files) or place, filesystem=store, format="parquet")


def _fragment_bounds(fragment, column: str):
    """Smallest and largest order value of one file, from row-group statistics where present, and its bytes."""
    import pyarrow.compute as pc

    meta = fragment.metadata
    index = meta.schema.to_arrow_schema().get_field_index(column)
    low = high = None
    size = sum(meta.row_group(g).total_byte_size for g in range(meta.num_row_groups))
    for g in range(meta.num_row_groups):
        group = meta.row_group(g)
        if group.num_rows == 0:
            continue
        stats = group.column(index).statistics
        if stats is None or not stats.has_min_max:
            # No statistics: read just this row group's order column.
            col = fragment.subset(row_group_ids=[g]).to_table(columns=[column]).column(column)
            mm = pc.min_max(col)
            g_low, g_high = mm["min"].as_py(), mm["max"].as_py()
            if g_low is None:
                continue
        else:
            g_low, g_high = stats.min, stats.max
        low = g_low if low is None else min(low, g_low)
        high = g_high if high is None else max(high, g_high)
    return low, high, size


def file_bounds(path: str, column: str, cache: dict | None = None) -> dict[str, tuple]:
    """Per file of the table, its smallest and largest order value (None when empty) and its bytes.

    ``cache`` maps file paths to their bounds, so a stream that asks again
    only reads the footers of files it has not seen; many are read at a time.
    """
    known = {} if cache is None else cache
    fragments = list(_dataset(path).get_fragments())
    new = [f for f in fragments if f.path not in known]
    with ThreadPoolExecutor(32) as pool:
        known.update(zip([f.path for f in new], pool.map(lambda f: _fragment_bounds(f, column), new)))
    return {f.path: known[f.path] for f in fragments}


def _overall(files: dict) -> tuple[int, int] | None:
    known = [b for b in files.values() if b[0] is not None]
    if not known:
        return None
    return int(min(b[0] for b in known)), int(max(b[1] for b in known))


def order_bounds(path: str, column: str, cache: dict | None = None) -> tuple[int, int] | None:
    """Smallest and largest order value of the table, from file footers."""
    return _overall(file_bounds(path, column, cache))


def _slices(low: int, high: int, parts: int | None, files: dict) -> list[SeqSlice]:
    """Cut ``[low, high]`` into at most ``parts`` contiguous slices, by default as many as the data needs.

    Each slice lists only the files whose range overlaps it, so a task opens just those.
    """

    def within(start: int, end: int) -> dict:
        return {f: b for f, b in files.items() if b[0] is not None and b[0] <= end and b[1] >= start}

    if high < low:
        return []
    if parts is None:
        parts = max(LEAST_PARTITIONS, -(-sum(b[2] for b in within(low, high).values()) // PARTITION_BYTES))
    step = -(-(high - low + 1) // max(1, parts))
    pieces = [(start, min(high, start + step - 1)) for start in range(low, high + 1, step)]
    return [SeqSlice(start, end, tuple(sorted(found))) for start, end in pieces if (found := within(start, end))]


EMPTY = SeqSlice(0, -1)


_COMPARE = {">": "__gt__", ">=": "__ge__", "<": "__lt__", "<=": "__le__", "=": "__eq__"}


def _passes(schema, where: Sequence[tuple]):
    """The comparisons as one Arrow filter that keeps every row Spark would keep, NaN above all numbers included."""
    import pyarrow as pa
    import pyarrow.dataset as ds

    out = ds.scalar(True)
    for column, operator, number in where:
        field = ds.field(column)
        passes = getattr(field, _COMPARE[operator])(ds.scalar(number))
        if operator in (">", ">=") and pa.types.is_floating(schema.field(column).type):
            passes = passes | field.is_nan()
        out = out & passes
    return out


def read_slice(path: str, column: str, names: list[str], piece: SeqSlice, where: Sequence[tuple] = ()):
    """Arrow batches of the table's rows whose order value lies in the slice."""
    import pyarrow.dataset as ds

    if piece.high < piece.low:
        return

    field = ds.field(column)
    dataset = _dataset(path, piece.files)
    wanted = (field >= piece.low) & (field <= piece.high) & _passes(dataset.schema, where)
    for batch in dataset.to_batches(columns=names, filter=wanted):
        if batch.num_rows:
            yield batch


class _Options:
    def __init__(self, options):
        self.path = options["path"]
        self.column = options.get("orderColumn", "seq")
        parts = options.get("numPartitions")
        self.parts = int(parts) if parts else None
        self.where = json.loads(options.get("where") or "[]")
        span = options.get("seqPerBatch")
        self.span = int(span) if span else None


class SeqRangeReader(DataSourceReader):
    def __init__(self, options, schema):
        self.opts = _Options(options)
        self.names = [f.name for f in schema.fields]

    def partitions(self):
        files = file_bounds(self.opts.path, self.opts.column)
        bounds = _overall(files)
        if bounds is None:
            return [EMPTY]
        return _slices(bounds[0], bounds[1], self.opts.parts, files) or [EMPTY]

    def read(self, partition):
        return read_slice(self.opts.path, self.opts.column, self.names, partition, self.opts.where)


class RangeStreamReader(DataSourceStreamReader):
    """Serves ranges of positions; offsets are ``{"seq": last position served}``.

    A subclass says which positions there are (``_bounds``) and how to cut and
    read a range of them (``_pieces``, ``read``).
    """

    span: int | None = None
    cursor: int | None = None

    def initialOffset(self):
        bounds = self._bounds()
        start = (bounds[0] - 1) if bounds else -1
        return {"seq": start}

    def latestOffset(self):
        bounds = self._bounds()
        if bounds is None:
            return {"seq": self.cursor if self.cursor is not None else -1}
        if self.cursor is None:
            self.cursor = bounds[0] - 1
        if self.span is None:
            self.cursor = max(self.cursor, bounds[1])
        else:
            self.cursor = max(self.cursor, min(self.cursor + self.span, bounds[1]))
        return {"seq": self.cursor}

    def partitions(self, start, end):
        # A restarted query replays its last planned range first; remember it.
        self._advance(end["seq"])
        return self._pieces(start["seq"] + 1, end["seq"]) or [EMPTY]

    def commit(self, end):
        # Called on restart with the last committed offset as well.
        self._advance(end["seq"])

    def _advance(self, value):
        if self.cursor is None or value > self.cursor:
            self.cursor = value


class SeqRangeStreamReader(RangeStreamReader):
    def __init__(self, options, schema):
        self.opts = _Options(options)
        self.span = self.opts.span
        self.names = [f.name for f in schema.fields]
        self.footers = {}

    def _bounds(self):
        return order_bounds(self.opts.path, self.opts.column, self.footers)

    def _pieces(self, low, high):
        return _slices(low, high, self.opts.parts, file_bounds(self.opts.path, self.opts.column, self.footers))

    def read(self, partition):
        return read_slice(self.opts.path, self.opts.column, self.names, partition, self.opts.where)


class SeqRangeDataSource(DataSource):
    """Serve a Parquet table in ranges of its order column, batch or streaming."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        raise ValueError("seq_range needs a schema: pass .schema(...) to the reader")

    def reader(self, schema):
        return SeqRangeReader(self.options, schema)

    def streamReader(self, schema):
        return SeqRangeStreamReader(self.options, schema)


def register(spark) -> None:
    """Make the ``seq_range`` format available to ``spark.read`` and ``spark.readStream``."""
    from thermoflow.shipping import ship_executor_code

    ship_executor_code()
    spark.dataSource.register(SeqRangeDataSource)


def read_seq_range(spark, path: str, order_column: str = "seq", num_partitions: int | None = None, schema=None):
    """Batch read of a table through the ``seq_range`` source."""
    register(spark)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.read.format(FORMAT_NAME).schema(schema).option("path", path).option("orderColumn", order_column)
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    return reader.load()


def stream_seq_range(
    spark,
    path: str,
    order_column: str = "seq",
    num_partitions: int | None = None,
    seq_per_batch: int | None = None,
    schema=None,
    where: Sequence[tuple[str, str, float]] = (),
):
    """Streaming read of a table, one order-column range per micro-batch.

    ``where`` holds comparisons such as ``("temperature", ">", 30.0)`` that the
    source judges itself, so rows that fail are never handed to Spark.  They
    belong to the returned stream alone.  The source keeps NaN as Spark's own
    comparison would; any other filter is put on the stream as usual.
    """
    register(spark)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.format(FORMAT_NAME).schema(schema).option("path", path).option("orderColumn", order_column)
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    if seq_per_batch:
        reader = reader.option("seqPerBatch", str(seq_per_batch))
    if where:
        reader = reader.option("where", json.dumps([list(w) for w in where]))
    return reader.load()
