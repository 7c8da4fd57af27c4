"""Join texts whose word shingles overlap by Jaccard similarity, found by MinHash signatures.

Every text has a signature cut into bands of minimum hashes.  Two texts are
candidates when they agree in a whole band; bands are as long as the target
recall at the threshold allows.  Candidates are gathered into clusters and every pair within a
cluster is compared exactly, in blocks: large clusters are spread over many
tasks, and only counts and a few links per text leave them, never all pairs.
Texts with the same words are one text from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.arrays import mix, per_text, powers, random_words, shingle_hashes, slices, word_hashes
from thermoflow.llm.components import components, staged
from thermoflow.session import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
DEPTH = 8
RECALL = 0.9999
BLOCK_TEXTS = 2048
BLOCK_WORDS = 2_000_000
_COLUMNS = 2048


def prefix_depth(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix that pairs at the threshold share in some tree with the target recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _sketch(data: np.ndarray, offsets: np.ndarray, shingle: int, depth: int) -> tuple[np.ndarray, ...]:
    """Per text: number of words, two hashes of its word sequence, and its prefix in every tree."""
    words, firsts = word_hashes(data, offsets)
    count = np.diff(firsts)
    place = np.arange(len(words)) - np.repeat(firsts[:-1], count)
    most = int(count.max(initial=0))
    content = [
        mix(per_text(np.add, words * powers(base, most)[place], firsts, 0)) for base in random_words(2, 41)
    ]
    hashes, ends = shingle_hashes(words, firsts, shingle)
    prefixes = np.empty((len(count), TREES), np.uint64)
    salts, factors = random_words(TREES * depth, 43), random_words(TREES * depth, 47)
    for tree in range(TREES):
        label = np.full(len(count), tree, np.uint64)
        for level in range(tree * depth, (tree + 1) * depth):
            label = mix(label + per_text(np.minimum, (hashes ^ salts[level]) * factors[level], ends, 0))
        prefixes[:, tree] = label
    return count, *content, prefixes


def _sketches(docs: DataFrame, shingle: int, depth: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                count, high, low, prefixes = _sketch(data, offsets, shingle, depth)
                labels = pa.ListArray.from_arrays(
                    np.arange(0, prefixes.size + 1, TREES, dtype=np.int32), pa.array(prefixes.ravel().view(np.int64))
                )
                ids = batch.column(0).slice(first, len(count))
                arrays = [ids, pa.array(count, pa.int64()), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), labels]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "words", "high", "low", "prefixes"])

    return docs.mapInArrow(sketch, "id long, words long, high long, low long, prefixes array<long>")


def _shared(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Row and column of every shingle that several texts have, each text's number of shingles, and the columns."""
    rows, values, sizes = [], [], np.zeros(len(texts), np.int64)
    for first, data, offsets in slices(texts):
        hashes, ends = shingle_hashes(*word_hashes(data, offsets), shingle)
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True), first):
            own = np.unique(hashes[a:b])
            sizes[i] = len(own)
            rows.append(np.full(len(own), i))
            values.append(own)
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.argsort(value, kind="stable")
    row, value = row[order], value[order]
    new = np.concatenate(([True], value[1:] != value[:-1]))
    run = np.cumsum(new) - 1
    several = np.bincount(run)[run] > 1
    column = np.cumsum(new[several]) - 1
    return row[several], column, sizes, int(column[-1]) + 1 if len(column) else 0


def _similar(texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle: int, threshold: float) -> np.ndarray:
    """Which left texts (rows) and right texts (columns) are at least as similar as the threshold."""
    row, column, sizes, columns = _shared(texts, shingle)
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, columns, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((len(texts), min(_COLUMNS, columns - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held[left] @ held[right].T
    total = sizes[left][:, None] + sizes[right][None, :]
    return common * (1 + threshold) >= threshold * total - 1e-3


def _compare(members: pa.Table, shingle: int, threshold: float) -> list[np.ndarray]:
    """Compare one cluster's texts of one pair of blocks: id, least linked id, links to texts and to documents."""
    ids, copies = members["id"].to_numpy(), members["copies"].to_numpy()
    block, other = members["block"].to_numpy(), members["other"].to_numpy()
    one = block[0] == other[0]
    left, right = np.flatnonzero(block <= other), np.flatnonzero(block >= other)
    if not len(left) or not len(right):  # a block without texts; the other one's own links are counted in its own pair
        return [ids, ids, np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)]
    similar = _similar(members["text"].combine_chunks(), left, right, shingle, threshold)
    if one:
        np.fill_diagonal(similar, False)
    root = ids.copy()
    texts, documents = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    texts[left], documents[left] = similar.sum(axis=1), similar @ copies[right]
    if not one:
        texts[right], documents[right] = similar.sum(axis=0), similar.T @ copies[left]
    most = np.iinfo(np.int64).max
    while True:  # pass the least id along links until nothing changes
        before = root.copy()
        for first in range(0, len(left), 256):
            part = slice(first, first + 256)
            near = np.where(similar[part], root[right][None, :], most).min(axis=1, initial=most)
            root[left[part]] = np.minimum(root[left[part]], near)
        if not one:
            for first in range(0, len(right), 256):
                part = slice(first, first + 256)
                near = np.where(similar[:, part], root[left][:, None], most).min(axis=0, initial=most)
                root[right[part]] = np.minimum(root[right[part]], near)
        if (root == before).all():
            return [ids, root, texts, documents]


def join_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: its class and how many others it is linked to.

    Two documents are linked when the sets of their ``shingle``-word runs have a
    Jaccard similarity of at least ``threshold``; case and punctuation don't
    count, and a shorter text is one run of all its words.  Returns ``key`` (a
    unique whole number), ``class_id`` (the least key that links lead to),
    ``n_links`` (linked documents, copies included) and ``n_texts`` (linked
    texts that differ from the document's own).  Texts without words, null ones
    included, are classes of their own without links.
    """
    name = "near-duplicates"
    whole = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = staged(_sketches(whole, shingle, prefix_depth(threshold)), name)
    texts = staged(
        sketches.where("words > 0")
        .groupBy("high", "low")
        .agg(F.min(F.struct("id", "words", "prefixes")).alias("first"), F.count("*").alias("copies"))
        .select("high", "low", "copies", "first.*"),
        name,
    )

    nodes = texts.select("id", F.explode("prefixes").alias("prefix"))
    shared = nodes.groupBy("prefix").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = components(nodes.join(shared, "prefix").select(F.col("id").alias("a"), "b"), name)
    members = staged(clusters.withColumnRenamed("node", "id").join(texts.select("id", "copies", "words"), "id"), name)

    # Small clusters share a task, large ones are cut into blocks and every two blocks meet in one.
    total = members.agg(F.sum("words"), F.count("*")).first()
    packs = 1 + max((total[0] or 0) // BLOCK_WORDS, total[1] // BLOCK_TEXTS)
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("words") / BLOCK_WORDS)).cast("int")
    sized = members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # The members grow with the corpus, so they are never broadcast.
    dealt = (
        whole.join(sized.withColumn("block", block).hint("merge"), "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("pair", F.struct(F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("pack", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(-1 - F.col("component")))
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("component")
        component = group["component"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], component[1:] != component[:-1])))
        found = [
            _compare(group.slice(a, b - a), shingle, threshold)
            for a, b in zip(starts, np.append(starts[1:], len(component)), strict=True)
        ]
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["id", "root", "texts", "documents"])

    columns = ["id", "component", "block", "other", "copies", "text"]
    compared = staged(
        dealt.select(*columns, "pack", "pair")
        .groupBy("pack", "pair")
        .applyInArrow(lambda group: compare(group.select(columns)), "id long, root long, texts long, documents long"),
        name,
    )
    classes = components(compared.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")), name)
    links = compared.groupBy("id").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    judged = (
        texts.select("high", "low", "id", "copies")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "high",
            "low",
            F.coalesce("component", "id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("n_links"),
            F.coalesce("texts", F.lit(0)).alias("n_texts"),
        )
    )
    worded = sketches.where("words > 0").join(judged, ["high", "low"]).select("id", "class_id", "n_links", "n_texts")
    wordless = sketches.where("words = 0").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long"), F.lit(0).cast("long"))
    return worded.union(wordless).withColumnRenamed("id", key)


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_near_duplicates(read_table(spark, tables_dir, "documents"))
