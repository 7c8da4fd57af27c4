"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.session import run_dir


def staged(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """Write a table once to the cluster's shared folder and read it back, so that no later step computes it again.

    Tasks hold rows of one row group at a time; ``group_bytes`` makes these smaller for tables of very long rows.
    """
    path = run_dir(df.sparkSession, name)
    writer = df.write if group_bytes is None else df.write.option("parquet.block.size", str(group_bytes))
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """The least node of each node's component, for every node that has an edge.

    ``edges`` has columns ``a`` and ``b``; rows with a null or with twice the
    same node link nothing.  Returns ``node`` and ``component``.  Each round
    relinks larger neighbours to the least one, first across all neighbours,
    then across smaller ones, until every component is a star around its least
    node; no node's neighbours are ever gathered in one place.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    stars = staged(down.distinct(), name)
    before = _fingerprint(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # First each node links its larger neighbours to the least of all its neighbours and itself,
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # then itself and its smaller neighbours to the least of those.
        least = _least(large)
        moved = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = staged(moved.union(least).distinct(), name)
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
