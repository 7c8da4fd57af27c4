"""Remove passages that an earlier document already holds, byte by byte.

A passage is a string of ``LENGTH`` bytes.  Every passage contains a least
hashed byte run, the same wherever the passage stands, so equal passages always
meet under that hash.  Neighbouring passages with the same least run travel as
one stretch; stretches that are equal as a whole are settled by comparing
hashes.  What is left, the stretches at the ends of copied text, is settled
exactly on a Burrows-Wheeler transform: intervals of suffixes are extended
backward one byte at a time, all at once, which yields common prefixes by
increasing length and stops at the passage length.  Where very many stretches
share a hash, as around a passage that stands in different surroundings all over
the corpus, they are cut into single passages, which meet by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.arrays import SLICE_BYTES, mix, powers, random_words, slices
from thermoflow.llm.components import staged
from thermoflow.session import read_table

LENGTH = 50
_RUN = 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PARTITION_BYTES = 16_000_000
GROUP_BYTES = 4_000_000
"""Open stretches that share a hash are sorted together up to this size."""
_STRETCH = "key long, least long, content long, id long, start int, n int, copied boolean"


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Least run hash, content hash, text, start and number of passages of every stretch."""
    if len(data) < LENGTH:
        return (*np.zeros((2, 0), np.uint64), *np.zeros((3, 0), np.int64))
    eight = data.astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | (eight[step:] << np.uint64(8 * step))
    one, two = random_words(2, 61)
    runs = mix(eight[:-8] * one + eight[8:] * two)
    least = _window_minimum(runs, LENGTH - _RUN + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[: len(least)] == text[LENGTH - 1 :]
    new = np.empty(len(least), bool)
    new[0] = True
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    new &= inside
    starts = np.flatnonzero(new)
    # A stretch ends where the next one starts, or at the last passage of its text.
    ends = np.minimum(np.append(starts[1:], len(least)), offsets[1:][text[starts]] - LENGTH + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(runs * powers(_BASE, len(runs)), dtype=np.uint64)))
    total = sums[ends + LENGTH - _RUN] - sums[starts]
    content = mix(total * powers(_INVERSE, len(runs))[starts] + (ends - starts).astype(np.uint64))
    return least[starts], content, text[starts], starts - offsets[text[starts]], ends - starts


def _first_ids(least: np.ndarray, content: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by hash and content, and in that order the first id with the same content."""
    order = np.lexsort((ids, content, least))
    a, b = least[order], content[order]
    new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else np.zeros(0, bool)
    return order, ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(a) else ids


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "least", "content", "id", "start", "n", "copied"]
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for first, data, offsets in slices(batch.column(1)):
            least, content, text, start, n = _stretches(data, offsets)
            ids = keys[first + text]
            # Copies within these documents are settled here, so a common passage sends few rows to its hash.
            order, earliest = _first_ids(least, content, ids)
            copied = np.zeros(len(ids), bool)
            copied[order] = ids[order] > earliest
            key = np.where(copied, mix(ids.astype(np.uint64)), least)
            columns = [key.view(np.int64), least.view(np.int64), content.view(np.int64), ids]
            arrays = [*map(pa.array, columns), pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(copied)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def _settle(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Tell copied stretches from open ones, which share their hash with an earlier document's different stretch.

    Open stretches are ``large`` when those of their hash have more than ``most`` bytes.
    """
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None:
        return
    column = lambda name: table[name].to_numpy()
    known = table.filter(table["copied"]).select(["id", "start", "n", "least", "copied"])
    yield from known.append_column("large", pa.array(np.zeros(len(known), bool))).to_batches()
    table = table.filter(pc.invert(table["copied"]))
    if not len(table):
        return
    order, earliest = _first_ids(column("least"), column("content"), column("id"))
    least, ids = column("least")[order], column("id")[order]
    copied = ids > earliest
    group = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    size = np.diff(np.append(group, len(ids)))
    several = np.repeat(np.minimum.reduceat(ids, group) < np.maximum.reduceat(earliest, group), size)
    kept = np.flatnonzero(copied | several)
    opened = np.where(several & ~copied, column("n")[order].astype(np.int64) + LENGTH, 0)
    large = np.repeat(np.add.reduceat(opened, group) > most, size) & ~copied
    settled = table.select(["id", "start", "n", "least"]).take(pa.array(order[kept]))
    settled = settled.append_column("copied", pa.array(copied[kept]))
    yield from settled.append_column("large", pa.array(large[kept])).to_batches()


def common_prefix_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``text``, and a class per suffix in its order: equal when the first ``length`` symbols are.

    Zeros end strings: no class reaches beyond one.
    """
    n = len(text)
    key = np.zeros(n + 7, np.uint64)
    key[:n] = text
    for step in (1, 2, 4):
        key = (key[:-step] << np.uint64(8 * step)) | key[step:]
    step = 8
    while True:  # sort by twice as many symbols each time, as far as matters here or until all suffixes differ
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([False], ranked[1:] != ranked[:-1])))
        if step >= length or rank[order[-1]] == n - 1:
            break
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        step *= 2
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    # Where the suffix without its first symbol stands: the step that undoes one backward extension.
    shorter = place[np.minimum(order + 1, n - 1)]
    first = text[order]
    interval = np.zeros(n, np.int32)  # each is named by where it starts
    shared = np.arange(n, dtype=np.int32)
    for _ in range(length):
        # Extending every interval backward: suffixes stay together if their first symbols and the rest's intervals agree.
        symbol, rest = first[shared], interval[shorter[shared]]
        new = np.ones(len(shared) + 1, bool)
        new[1:-1] = (symbol[1:] != symbol[:-1]) | (symbol[1:] == 0) | (rest[1:] != rest[:-1])
        starts = np.flatnonzero(new)
        interval[shared] = np.repeat(shared[starts[:-1]], np.diff(starts))
        shared = shared[~(new[:-1] & new[1:])]  # a suffix alone in its interval stays alone
    return order, interval


_CONTEXTS = ((0, 26), (9, 18), (17, 9), (26, 0))
"""Bytes left and right of a 16-byte run; every 50-byte passage with the run holds one of them whole."""


def _may_match(text: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which stretches may share a passage with one of another document that has the same least run.

    A shared passage has the run and one of its contexts in common.  A stretch
    that holds its run more than once, or none as hashed, has no fixed place for
    contexts; then all stretches of that run are kept.
    """
    eight = text.astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | (eight[step:] << np.uint64(8 * step))
    one, two = random_words(2, 61)
    row = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(text))))[: len(eight) - 8]
    at = np.flatnonzero(mix(eight[:-8] * one + eight[8:] * two) == least.view(np.uint64)[row])
    at = at[at + _RUN <= ends[row[at]]]
    found = np.bincount(row[at], minlength=len(begins))
    run = np.zeros(len(begins), np.int64)
    run[row[at]] = at
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers(_BASE, len(text)), dtype=np.uint64)))
    back = powers(_INVERSE, len(text) + 1)
    kept = np.isin(least, least[found != 1])
    for left, right in _CONTEXTS:
        start, stop = run - left, run + _RUN + right
        own = np.flatnonzero((found == 1) & (start >= begins) & (stop <= ends))
        context = mix((sums[stop[own]] - sums[start[own]]) * back[start[own]]) ^ least[own].view(np.uint64)
        order = np.argsort(context, kind="stable")
        groups = np.flatnonzero(np.concatenate(([True], np.diff(context[order]) != 0))) if len(own) else np.zeros(0, np.int64)
        if len(groups):
            of = ids[own][order]
            several = np.minimum.reduceat(of, groups) < np.maximum.reduceat(of, groups)
            kept[own[order[np.repeat(several, np.diff(np.append(groups, len(own))))]]] = True
    return kept


def _joined(part: pa.Table) -> np.ndarray:
    """The part's stretches as one text; zeros end them, and UTF-8 has no byte 255 to confuse a text's own zeros with."""
    return np.frombuffer(b"\0".join(b.replace(b"\0", b"\xff") for b in part["bytes"].to_pylist()) + b"\0", np.uint8)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of open stretches that also start in an earlier document, as runs of starts."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is None or not len(rows):
        return
    rows = rows.sort_by("least")
    size = np.cumsum(pc.binary_length(rows["bytes"]).to_numpy() + 1)
    least = rows["least"].to_numpy()
    ends = np.flatnonzero(np.concatenate((least[1:] != least[:-1], [True]))) + 1
    first = 0
    while first < len(rows):  # whole groups, about a slice's bytes at a time
        done = size[first - 1] if first else 0
        fits = ends[(ends > first) & (size[ends - 1] <= done + 2_000_000)]
        last = int(fits[-1] if len(fits) else ends[ends > first][0])
        part = rows.slice(first, last - first)
        first = last
        text = _joined(part)
        ends_at = np.flatnonzero(text == 0)
        begins = np.concatenate(([0], ends_at[:-1] + 1))
        part = part.filter(pa.array(_may_match(text, begins, ends_at, part["least"].to_numpy(), part["id"].to_numpy())))
        if not len(part):
            continue
        text = _joined(part)
        order, interval = common_prefix_classes(text, LENGTH)
        row = np.concatenate(([0], np.cumsum(text[:-1] == 0)))
        ids = part["id"].to_numpy()[row]
        new = np.flatnonzero(np.concatenate(([True], interval[1:] != interval[:-1])))
        earliest = np.repeat(np.minimum.reduceat(ids[order], new), np.diff(np.append(new, len(ids))))
        found = np.zeros(len(text) + 1, bool)
        found[order] = ids[order] > earliest
        edges = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0))
        start, end = edges[::2], edges[1::2]
        begins = np.concatenate(([0], np.flatnonzero(text == 0)[:-1] + 1))
        at = part["start"].to_numpy()[row[start]] + start - begins[row[start]]
        arrays = [pa.array(ids[start]), pa.array(at, pa.int32()), pa.array(end - start, pa.int32())]
        yield pa.RecordBatch.from_arrays(arrays, names=["id", "start", "n"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every passage of the stretches, with its text and start."""
    places = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    salts = random_words(2 * len(places), 67).reshape(2, -1)
    for batch in batches:
        sizes = pc.binary_length(batch["bytes"]).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + SLICE_BYTES, side="right")))
            part = batch.slice(first, last - first)
            eight = np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8).astype(np.uint64)
            for step in (1, 2, 4):
                eight = eight[:-step] | (eight[step:] << np.uint64(8 * step))
            count = sizes[first:last] - LENGTH + 1
            row = np.repeat(np.arange(last - first), count)
            place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
            at = (ends[first:last] - sizes[first:last] - ends[first] + sizes[first])[row] + place
            high, low = (mix(sum(mix(eight[at + j] + salt) for j, salt in zip(places, own, strict=True))) for own in salts)
            start = part["start"].to_numpy()[row] + place
            arrays = [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), part["id"].take(pa.array(row))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(start, pa.int32())], names=["high", "low", "id", "start"])
            first = last


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans, sizes = [], [], [], []
        for text, runs in zip(batch.column(1), batch.column(2), strict=True):
            data = text.as_buffer() if text.is_valid else b""
            size = len(data) if text.is_valid else 0
            edges = np.zeros(size + 1, np.int32)
            if runs.is_valid and len(runs.values):
                start = runs.values.field("start").to_numpy()
                np.add.at(edges, start, 1)
                np.add.at(edges, start + runs.values.field("n").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(edges)[:size] > 0
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if size else b"")
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            sizes.append(size)
        numbers = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
        arrays = [batch.column(0), pa.array(kept, pa.binary()), *numbers]
        yield pa.RecordBatch.from_arrays(arrays, names=["id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each whole text without the bytes of passages that also start in a document with a smaller key.

    Passages never cross documents, overlap freely, and are judged on the input.
    Returns ``key`` (a unique whole number), ``kept`` (the remaining UTF-8 bytes,
    which may cut a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs
    removed).  Null and short texts keep all they have.
    """
    name = "repeated-passages"
    whole = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PARTITION_BYTES
    stretches = whole.where(F.octet_length("text") >= LENGTH).mapInArrow(_cut, _STRETCH)
    settle = partial(_settle, most=GROUP_BYTES)
    settled = staged(
        stretches.repartition(parts, "key").mapInArrow(
            settle, "id long, start int, n int, least long, copied boolean, large boolean"
        ),
        name,
    )
    # These tables grow with the corpus, so they are never broadcast.
    run = F.struct("start", "n")

    def strings(stretches: DataFrame) -> DataFrame:
        unsettled = stretches.groupBy("id").agg(F.collect_list(F.struct("start", "n", "least")).alias("open"))
        return (
            whole.join(unsettled.hint("merge"), "id")
            .select("id", F.encode("text", "UTF-8").alias("bytes"), F.explode("open").alias("open"))
            .select("id", "open.*", "bytes")
            .select("id", "start", "least", F.expr(f"substring(bytes, start + 1, n + {LENGTH - 1})").alias("bytes"))
        )

    small = strings(settled.where("NOT copied AND NOT large"))
    compared = small.repartition(parts, "least").mapInArrow(_compare, "id long, start int, n int")
    large = settled.where("large")
    if not large.isEmpty():
        passages = staged(strings(large).mapInArrow(_passages, "high long, low long, id long, start int"), name)
        earliest = passages.groupBy("high", "low").agg(F.min("id").alias("earliest"))
        copies = passages.join(earliest.hint("merge"), ["high", "low"]).where("id > earliest")
        compared = compared.union(copies.select("id", "start", F.lit(1).alias("n")))
    runs = settled.where("copied").select("id", "start", "n").union(compared).groupBy("id").agg(F.collect_list(run).alias("runs"))
    marked = whole.join(runs.hint("merge"), "id", "left").select("id", "text", "runs")
    return marked.mapInArrow(
        _strip, "id long, kept binary, n_bytes long, n_removed long, n_spans long"
    ).withColumnRenamed("id", key)


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones: sizes, removed runs and a digest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
