"""Near-duplicate classes and link counts against a comparison of every pair."""

import random
import re

import pyarrow.parquet as pq

from thermoflow.llm import near_duplicates
from thermoflow.llm.components import components
from thermoflow.llm.near_duplicates import join_near_duplicates, near_duplicates_query, prefix_depth


def _shingles(text):
    w = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def _expected(texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    by_shingle = {}
    for i, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    pairs = {(a, b) for ids in by_shingle.values() for a in ids for b in ids if a < b}
    linked = [(a, b) for a, b in pairs if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    root, links = {i: i for i in texts}, dict.fromkeys(texts, 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        links[a] += 1
        links[b] += 1
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {(i, find(i), links[i]) for i in texts}


def test_documents(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{odd}/documents.parquet").to_pylist()}
    expected = _expected(texts)
    assert sum(n > 0 for _, _, n in expected) > 100
    assert {(r.doc_id, r.class_id, r.n_links) for r in near_duplicates_query(spark, odd).collect()} == expected


def test_large_cluster_in_blocks(spark, monkeypatch):
    """A cluster many times a block's size gives the same links; the texts are made up for the test."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(120)] = f"x{rng.randrange(30)}"
        texts[i] = " ".join(words)
    texts |= {150: None, 151: "", 152: "?!", 153: "a b", 154: "A, b.", 155: "b a", 156: "z " * 100_000}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, class_id string")
    assert {(r.doc_id, r.class_id, r.n_links) for r in join_near_duplicates(df).collect()} == _expected(texts)
    assert join_near_duplicates(df.limit(0)).count() == 0


def test_few_long_texts_leave_blocks_empty(spark, monkeypatch):
    """However the few texts of a cluster fall into its blocks, each link counts once; the texts are made up for the test."""
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 100)
    texts = {}
    for pair in range(12):
        words = [f"p{pair}w{i}" for i in range(120)]
        texts |= {2 * pair: " ".join(words), 2 * pair + 1: " ".join([*words, "more"])}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {(r.doc_id, r.class_id, r.n_links) for r in join_near_duplicates(df).collect()} == _expected(texts)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 45), (45, 60), (70, 70), (None, 3), (90, 80), (90, 80)]
    df = spark.createDataFrame(edges, "a long, b long")
    found = {r.node: r.component for r in components(df).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {45: 45, 50: 45, 60: 45, 80: 80, 90: 80}


def test_prefix_depth():
    assert prefix_depth(0.8) == 5 and prefix_depth(0.95) > 5 and prefix_depth(0.1) == 1
