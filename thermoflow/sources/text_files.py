"""Folders of text files as tables of lines with their file and line number.

Lines end at LF only, so a carriage return stays part of its line; a final
newline adds no empty line.  Large files are split across tasks; the line
number is rebuilt exactly without sorting the lines: every split counts its
lines, a small table of splits turns those counts into each split's first line
number, and each line adds its position inside its split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _folder_path(spark: SparkSession, folder: str) -> str:
    """The folder's full path as scanned files name it: URI-encoded, without scheme and host."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toUri().getRawPath().rstrip("/")


def lines_reader(spark: SparkSession, streaming: bool = False):
    """A text reader that splits at LF only and walks nested folders."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")


def with_file_columns(raw: DataFrame, root: str) -> DataFrame:
    """Select the line plus its file path, split start and file name under ``root``.

    The file name is the part of the file's path after the folder's path, so
    the folder may be given with or without a scheme.
    """
    path = F.col("_metadata.file_path")
    within = F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    relative = F.substring(within, len(_folder_path(raw.sparkSession, root)) + 2, 1 << 30)
    return raw.select(
        F.col("value").alias("line"),
        F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        path.alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def number_lines(lines: DataFrame, stored: bool = False) -> DataFrame:
    """Add ``line_no`` to lines straight from a text scan; columns computed from the line are kept.

    ``lines`` must come directly from the scan (columns ``line``,
    ``file_name``, ``_path``, ``_block``) so that the row id assigned here
    follows the order of lines within each split.  Nothing is shuffled but the
    per-split counts, whose table has one row per input split and is therefore
    bounded by what the driver already plans for the scan.  With ``stored``
    lines, which are read several times, splits are counted at once and not
    anew each time.
    """
    raw = lines.withColumn("_rid", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    if stored:
        starts = lines.sparkSession.createDataFrame(starts.collect(), starts.schema)
    computed = [c for c in lines.columns if c not in ("line", "file_name", "_path", "_block")]
    numbered = raw.join(F.broadcast(starts), ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_start") + F.col("_rid") - F.col("_first") + 1).alias("line_no"),
        "line",
        *computed,
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: ``file_name, line_no, line``.

    ``file_name`` is the path relative to ``folder``; ``line_no`` is 1-based
    within the file; the line is kept exactly (no trimming, CR kept).
    """
    raw = lines_reader(spark).load(folder)
    return number_lines(with_file_columns(raw, folder))


# Most new files one streaming micro-batch takes, so that a folder with a
# backlog of files is worked off in bounded micro-batches.
MAX_FILES_PER_TRIGGER = 10_000


def stream_files(
    spark: SparkSession, folder: str, files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A stream of the lines of files landing in ``folder``, with file columns.

    Each file is taken whole by one micro-batch and never again, across
    restarts.  Line numbers need the whole file, so they are added per
    micro-batch with :func:`number_lines` (see ``thermoflow.streaming``).
    ``files_per_trigger`` caps the files of one micro-batch; ``None`` takes
    every new file at once.
    """
    reader = lines_reader(spark, streaming=True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return with_file_columns(reader.load(folder), folder)
