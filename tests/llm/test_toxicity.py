"""Toxicity: word probabilities against all taggings, spans and held-out labels of made-up texts, and odd rows."""

import itertools
import random

import numpy as np
import pytest

from thermoflow.llm.toxicity import _most_toxic, _chain, fit_toxicity, score_toxicity, toxicity_query


def test_chain_equals_all_taggings():
    rng = np.random.default_rng(3)
    firsts = np.array([0, 5, 5, 6, 13])
    evidence, follows = rng.normal(0, 2, 13), rng.normal(0, 1, (2, 2))
    before, after = _chain(evidence, firsts, follows, 1e-12)
    for start, end in itertools.pairwise(firsts):
        taggings = list(itertools.product((0, 1), repeat=end - start))
        weight = [np.exp(np.dot(t, evidence[start:end]) + sum(follows[a, b] for a, b in itertools.pairwise(t))) for t in taggings]
        for i in range(end - start):
            toxic = sum(w for w, t in zip(weight, taggings, strict=True) if t[i])
            odds = (evidence + before + after)[start + i]
            assert odds == pytest.approx(np.log(toxic / (sum(weight) - toxic)), abs=1e-6)
    assert _most_toxic(np.array([0.0, 0.0]), np.array([0, 2, 2])).tolist() == pytest.approx([np.log(2) / 4, -10])


@pytest.fixture(scope="module")
def texts():
    """Made-up words; those that start with ``vilor`` stand for insults."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abdeimnorstu", k=draw.randint(2, 9))) for _ in range(900)]
    rows = []
    for i in range(700):
        text = draw.choices(words, k=draw.randint(5, 60))
        for _ in range(3 * (i % 4 == 0)):
            text[draw.randrange(len(text))] = "Vilor" + "".join(draw.choices("aeiou", k=3))
        rows.append((i, "é " + " ".join(text) + ".", int(i % 4 == 0)))
    return rows


def test_held_out_texts_and_spans(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 500"))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    right = [(found[i].score >= 0.5) == bool(toxic) for i, _, toxic in texts if i >= 500]
    assert np.mean(right) > 0.97
    marked = [text[s.start : s.end] for i, text, _ in texts if i >= 500 for s in found[i].spans]
    assert np.mean([all(w.startswith("Vilor") for w in m.split()) for m in marked]) > 0.95
    assert len(marked) > 100


def test_odd_rows(spark, texts):
    docs = spark.createDataFrame([*texts, (None, None, 1), (1, "x", None), (2, "", 0), (3, "", 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs)
    bad = "Viloraaa " * 30_000
    odd = [(None, None, "a"), (1, "", "a"), (1, "", "a"), (2, " .;\n", "a"), (3, bad, "a"), (4, "und die " * 40_000, "a"), (5, "漢字 Viloreee", "a")]
    rows = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string, score string"), model).collect()
    assert len(rows) == len(odd)
    by_id = {r.doc_id: r for r in rows}
    assert all(by_id[i].score < 0.5 and not by_id[i].spans for i in (None, 1, 2, 4))
    assert by_id[3].score > 0.9 and by_id[5].score > 0.5 and [tuple(s) for s in by_id[5].spans] == [(3, 11)]
    clean = fit_toxicity(docs.where("toxic = 0"))
    assert all(r.score < 0.51 for r in score_toxicity(docs, clean).limit(50).collect())
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0))).count() == 0


def test_documents(spark, odd):
    rows = toxicity_query(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
