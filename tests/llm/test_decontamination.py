"""Benchmark passages against a plain comparison of every pair; the texts below are made up for the test."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq

from thermoflow.llm.decontamination import MASKS, WINDOW, benchmark_leaks_query, drop_leaks, find_leaks


def _words(text):
    return re.findall(r"(?:[a-zA-Z0-9]|[^\x00-\x7f])+", text or "")


def _leaks(doc, item):
    d, b = _words(doc.lower() if doc else doc), _words(item.lower() if item else item)
    n = min(WINDOW, len(b))
    if n < 5:
        return False
    allowed = 2 if len(b) >= WINDOW else 0
    return any(
        sum(x != y for x, y in zip(d[i : i + n], b[j : j + n], strict=True)) <= allowed
        for i in range(len(d) - n + 1)
        for j in range(len(b) - n + 1)
    )


def test_masks_survive_two_replaced_words():
    for gone in combinations(range(WINDOW), 2):
        assert any(
            all(i + j not in gone for j, m in enumerate(mask) if m == "1")
            for mask in MASKS
            for i in range(WINDOW - len(mask) + 1)
        )


def test_against_every_pair(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 30)))) for i in range(25)] + [(25, None), (26, ""), (3, "A b c. D-e")]
    docs = []
    for i in range(120):
        text = rng.choices(words, k=rng.randint(0, 60))
        if i % 3 == 0:
            passage = items[i % 25][1].split()
            for _ in range(i % 4):
                passage[rng.randrange(len(passage))] = "other"
            text[5:5] = passage[: rng.randint(8, 30)]
        docs.append((i, " ".join(text).upper() if i % 2 else ", ".join(text), "x"))
    docs += [(120, None, "x"), (121, "", "x"), (122, "x " * 100_000 + "a b, c d e", "x"), (122, "a b c d e", "x")]
    d = spark.createDataFrame(docs, "doc_id long, text string, item_words string")
    b = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((i, k) for i, t, _ in docs for k, x in items if _leaks(t, x))
    assert len(expected) > 15
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(d, b).collect()) == expected
    dirty = {i for i, _ in expected}
    assert sorted(r.doc_id for r in drop_leaks(d, b).collect()) == [i for i, _, _ in docs if i not in dirty]
    assert find_leaks(d, b.limit(0)).count() == find_leaks(d.limit(0), b).count() == 0


def test_documents_with_whole_items(spark, sf001):
    docs = pq.read_table(f"{sf001}/documents.parquet").to_pylist()
    items = pq.read_table(f"{sf001}/benchmark.parquet").to_pylist()
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks_query(spark, sf001).collect()}
    assert found == {(d["doc_id"], i["item_id"]) for d in docs for i in items if i["text"] in (d["text"] or "")}
