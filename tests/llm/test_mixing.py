"""Mixing against a plain apportionment and a plain resharing of targets."""

import re

import pyarrow.parquet as pq
import pytest

from thermoflow.llm.mixing import apportion, mix_query, mix_sources, mixed_documents


def _targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, full, total = set(names), {}, sum(sizes.values())
    while True:
        rest = total - sum(full.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in left) for s in left}
        over = {s for s in left if share[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return full | share
        full |= {s: 3 * sizes[s] for s in over}
        left -= over


def test_documents(spark, odd):
    docs = {r["doc_id"]: r for r in pq.read_table(f"{odd}/documents.parquet").to_pylist()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for i, r in docs.items()}
    sizes = {}
    for i, r in docs.items():
        sizes[r["source"]] = sizes.get(r["source"], 0) + size[i]
    targets = _targets(sizes)
    rows = mix_query(spark, odd).collect()
    assert {r.doc_id: r.size for r in rows} == size and len(rows) == len(docs)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        source = docs[r.doc_id]["source"]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 130 for s in sizes)
    assert sorted(rows) == sorted(mix_query(spark, odd).collect())


def test_apportion(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 0, "e": 1, "f": 24}
    for seats in (1, 2, 7, 10, 100, 1001):
        held = dict.fromkeys(votes, 0)
        for _ in range(seats):
            held[min(votes, key=lambda p: (-votes[p] / (2 * held[p] + 1), p))] += 1
        df = spark.createDataFrame([(0, p, v, seats) for p, v in votes.items()], "g int, p string, v long, s long")
        assert {r.p: r.blocks for r in apportion(df, "g", "p", "v", "s").collect()} == {p: n for p, n in held.items() if votes[p]}


def test_mixed_texts_and_shards(spark):
    rows = [(i, " a b\tc  d e " * (i % 40), "hot" if i % 3 else f"s{i % 5}", "x") for i in range(400)]
    rows += [(400, None, None, "x"), (401, "", None, "x"), (402, "w " * 200_000, "long", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    options = {"block_words": 16, "shard_words": 2_000}
    taken = {r.doc_id: r for r in mix_sources(df, **options).collect()}
    assert len(taken) == 403
    hot = [r for r in taken.values() if rows[r.doc_id][2] == "hot"]
    assert abs(sum(r.taken for r in hot) - hot[0].target) <= 0.02 * hot[0].target
    words = {}
    for r in mixed_documents(df, **options).collect():
        assert rows[r.doc_id][1] == r.text and r.target == "x"
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert all(abs(words.get(i, 0) - r.taken) <= r.size / 2 for i, r in taken.items())
    for source in ("hot", "s0", "s3"):
        own = [r for r in taken.values() if rows[r.doc_id][2] == source]
        assert sum(words.get(r.doc_id, 0) for r in own) == pytest.approx(own[0].target, rel=0.05, abs=300)
    assert mix_sources(df.limit(0)).count() == 0
