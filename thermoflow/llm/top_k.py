"""Exact top-k search by inner product with vector-approximation files.

Every component is quantised to a small cell.  For a query, a scan over the
cells alone bounds each vector's score from above; exact vectors are then read
in the order of that bound, until the k-th best score is at least the next
bound.  Vectors and queries are cut into blocks by key, and each pair of blocks
is searched in one task, so neither side has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.session import read_table

BLOCK = 16_384
"""Vectors in a block, about."""
QUERY_BLOCK = 1024
CELLS = 64
"""Cells per component."""
_READ = 256
_FIELDS = "query_id long, vec_id long, score long"


def _approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell number of every component, and each dimension's lowest value and cell width."""
    low = vectors.min(axis=0)
    width = np.maximum((vectors.max(axis=0) - low) // CELLS + 1, 1)
    return ((vectors - low) // width).astype(np.uint8), low, width


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """Best ``k`` vectors of each query by (score descending, id), as ids and scores."""
    cells, low, width = _approximate(vectors)
    # The upper bound takes each cell's top for positive query components and its bottom for the others.
    scaled = (queries * width).astype(np.float64)
    base = queries @ low + (np.maximum(queries, 0) * (width - 1)).sum(axis=1)
    for first in range(0, len(queries), 64):
        bounds = scaled[first : first + 64] @ cells.T.astype(np.float64) + base[first : first + 64, None]
        for i, bound in enumerate(bounds, first):
            bound[ids == query_ids[i]] = -np.inf
            left = int((bound > -np.inf).sum())
            best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.float64)
            read, size = 0, _READ
            while read < left:
                # Widen the part of the bound order that has been read, a few times as much each time.
                take = min(left, size)
                nearest = np.argpartition(-bound, take - 1)[:take] if take < len(bound) else np.arange(len(bound))
                nearest = nearest[bound[nearest] > -np.inf]
                score = vectors[nearest] @ queries[i]
                order = np.lexsort((ids[nearest], -score))[:k]
                best_ids, best = ids[nearest][order], score[order]
                read, size = take, size * 4
                # Any unread vector's bound is at most the lowest one read; a tie could still have a smaller id.
                if len(best) == k and best[-1] > bound[nearest].min():
                    break
            yield query_ids[i], best_ids, best


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK, query_block: int = QUERY_BLOCK
) -> DataFrame:
    """For each query its ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers held
    as doubles.  A query never finds its own id; equal scores go to the smaller
    id; a query with fewer candidates returns all of them.  Vectors that are
    null, hold null or non-finite components, or differ from the query in length
    take no part.  Scores are exact while sums stay below 2**53.
    """

    def usable(df: DataFrame) -> DataFrame:
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select("vec_id", "vector").where(F.col("vector").isNotNull() & ~bad & (F.size("vector") > 0))

    held, asked = usable(vectors), usable(queries)
    n = max(1, -(-held.count() // block))
    m = max(1, -(-asked.count() // query_block))

    def part(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = held.select("*", part(n).alias("v"), every(m).alias("q"))
    right = asked.select("*", part(m).alias("q"), every(n).alias("v"))

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        def grouped(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
            column = table["vector"].combine_chunks()
            lengths = np.diff(column.offsets.to_numpy())
            values, starts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()[:-1]
            ids = table["vec_id"].to_numpy()
            return {
                int(d): (ids[lengths == d], values[starts[lengths == d][:, None] + np.arange(d)])
                for d in np.unique(lengths)
            }

        out: list[list[np.ndarray]] = [[], [], []]
        there = grouped(found)
        for d, (query_ids, query) in grouped(wanted).items():
            if d in there:
                ids, exact = there[d]
                for query_id, best_ids, best in _search(query, query_ids, exact, ids, k):
                    for column, values in zip(out, (np.full(len(best), query_id), best_ids, best), strict=True):
                        column.append(values.astype(np.int64))
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    best = left.groupBy("v", "q").cogroup(right.groupBy("v", "q")).applyInArrow(search, _FIELDS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding, by the inner product of components in 1/1024 steps."""
    stored = read_table(spark, tables_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    # floor() turns NaN and infinities into numbers, so such vectors go before.
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = stored.where(F.col("embedding").isNotNull() & ~odd).select("vec_id", steps.alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
