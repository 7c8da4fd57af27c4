"""Find passages of benchmark items in training documents by spaced seeds.

A seed is a hash of the words under a fixed mask that skips some positions, so
it still matches when a skipped word was replaced.  Seeds of the benchmark are
joined to the seeds of each document as it is read, and every hit is verified
word by word along its alignment.  The benchmark is worked through in blocks of
bounded size, so the documents are read once per block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.arrays import mix, random_words, slices, word_hashes
from thermoflow.session import read_table

WINDOW = 13
"""Words of an item that must stand in a document, in order."""
REPLACED = 2
"""Words among them that may be replaced by others."""
MASKS = ("11101011", "110100111")
"""However two words of a window are replaced, one of these masks still fits somewhere in it."""
SHORTEST = 5
"""Shorter items than the window must occur whole; items of fewer words than this are no evidence."""
BLOCK_BYTES = 8_000_000
_TABLE = 1 << 20


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the words under the mask at each position that has room for it."""
    room = len(words) - len(mask) + 1
    total = np.zeros(max(room, 0), np.uint64)
    if room > 0:
        for j, factor in enumerate(random_words(len(mask), 31)):
            if mask[j] == "1":
                total += words[j : j + room] * factor
    return mix(total + np.uint64(int(mask, 2)))


@dataclass(frozen=True)
class BenchmarkIndex:
    """Words of a block of items and, for each mask, the sorted seeds with their positions."""

    words: np.ndarray
    firsts: np.ndarray
    seeds: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _index(texts: pa.Array) -> BenchmarkIndex:
    parts = [word_hashes(data, offsets) for _, data, offsets in slices(texts)]
    words = np.concatenate([w for w, _ in parts]) if parts else np.zeros(0, np.uint64)
    firsts = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts])))) if parts else np.zeros(1, int)
    item = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    length = np.diff(firsts)
    short = [m for m in np.unique(length) if SHORTEST <= m < WINDOW]
    seeds = {}
    for mask in (*MASKS, *("1" * int(m) for m in short)):
        found = _seeds(words, mask)
        at = np.arange(len(found))
        fits = at + len(mask) <= firsts[1:][item[at]]
        fits &= length[item[at]] >= WINDOW if mask in MASKS else length[item[at]] == len(mask)
        order = np.argsort(found[fits], kind="stable")
        table = np.zeros(_TABLE, bool)
        table[(found[fits] % _TABLE).astype(int)] = True
        seeds[mask] = (found[fits][order], at[fits][order], table)
    return BenchmarkIndex(words, firsts, seeds)


def _verified(words: np.ndarray, item: np.ndarray) -> int:
    """Item words that stand in the aligned words within a window that fits; 0 is no match beyond the texts' ends."""
    equal = words == item
    window = min(WINDOW, len(item))
    allowed = REPLACED if len(item) >= WINDOW else 0
    sums = np.cumsum(np.concatenate(([0], equal)))
    fits = sums[window:] - sums[:-window] >= window - allowed
    if not fits.any():
        return 0
    covered = np.convolve(fits, np.ones(window, int)) > 0
    return int((covered & equal).sum())


def _overlaps(texts: pa.Array, index: BenchmarkIndex) -> dict[tuple[int, int], int]:
    """For each (row, item) that overlap, the number of item words found at the best alignment."""
    found: dict[tuple[int, int], int] = {}
    item_of = np.repeat(np.arange(len(index.firsts) - 1), np.diff(index.firsts))
    for first, data, offsets in slices(texts):
        words, firsts = word_hashes(data, offsets)
        alignments = []
        for mask, (seeds, places, table) in index.seeds.items():
            own = _seeds(words, mask)
            at = np.flatnonzero(table[(own % _TABLE).astype(np.int64)])
            low, high = np.searchsorted(seeds, own[at], "left"), np.searchsorted(seeds, own[at], "right")
            times = high - low
            if times.any():
                ends = np.cumsum(times)
                place = places[np.arange(ends[-1]) + np.repeat(low - (ends - times), times)]
                here = np.repeat(at, times)
                text = np.searchsorted(firsts, here, "right") - 1
                item = item_of[place]
                alignments.append(np.stack([text, item, here - (place - index.firsts[item])], axis=1))
        if not alignments:
            continue
        for text, item, start in np.unique(np.concatenate(alignments), axis=0):
            own = index.words[index.firsts[item] : index.firsts[item + 1]]
            there = np.zeros(len(own), np.uint64)  # hashes are never 0 by chance worth counting
            begin, end = max(start, firsts[text]), min(start + len(own), firsts[text + 1])
            there[begin - start : end - start] = words[begin:end]
            matched = _verified(there, own)
            if matched:
                pair = (first + int(text), int(item))
                found[pair] = max(found.get(pair, 0), matched)
    return found


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[pa.Table]:
    """The distinct items in blocks of about ``BLOCK_BYTES`` of text."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where(F.col(text) != "").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    A passage is ``WINDOW`` words of the item in a row, of which up to
    ``REPLACED`` are replaced; shorter items must occur whole.  Case and
    punctuation don't count.  Returns ``key``, ``item``, ``n_words`` (item words
    found) and ``item_words``.  Null and empty texts on either side match
    nothing; repeated document rows each give their own rows.
    """
    kept = docs.select(F.col(key), F.col(text).alias("__text"))
    none = benchmark.sparkSession.createDataFrame(
        [], kept.select(key).schema.add(item, benchmark.schema[item].dataType).add("n_words", "long").add("item_words", "long")
    )
    out, schema, names = none, none.schema, none.columns
    for table in _blocks(benchmark, item, item_text):
        index = _index(table["text"].combine_chunks())
        ids = table["item"].combine_chunks()

        def scan(
            batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index, ids: pa.Array = ids
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _overlaps(batch.column(1), index)
                rows, items = pa.array([r for r, _ in found], pa.int64()), pa.array([i for _, i in found], pa.int64())
                lengths = pa.array([int(index.firsts[i + 1] - index.firsts[i]) for _, i in found], pa.int64())
                arrays = [batch.column(0).take(rows), ids.take(items), pa.array(found.values(), pa.int64()), lengths]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

        out = out.union(kept.mapInArrow(scan, schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that share no passage with any benchmark item, with all their columns (see ``find_leaks``)."""
    for table in _blocks(benchmark, item, item_text):
        index = _index(table["text"].combine_chunks())
        place = docs.columns.index(text)

        def clean(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index, place: int = place) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _ in _overlaps(batch.column(place), index)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the words found."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
