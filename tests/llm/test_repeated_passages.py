"""Removed passages against a plain scan of all 50-byte strings; the small texts are made up for the test."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq

from thermoflow.llm import repeated_passages
from thermoflow.llm.repeated_passages import common_prefix_classes, remove_repeats, repeated_passages_query


def _expected(texts):
    first, out = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        starts = [p for p in range(len(data) - 49) if first.setdefault(data[p : p + 50], i) < i]
        gone = np.zeros(len(data) + 1, bool)
        for p in starts:
            gone[p : p + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]]) if data else b""
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return out


def test_documents(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{odd}/documents.parquet").to_pylist()}
    expected = {i: (*e[:3], hashlib.sha256(e[3]).hexdigest()) for i, e in _expected(texts).items()}
    rows = repeated_passages_query(spark, odd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected


def test_small_texts(spark):
    rng = random.Random(2)
    pool = ["".join(rng.choices("ab é", k=rng.randint(40, 130))) for _ in range(12)]
    texts = {i: "".join(rng.choices([*pool, "x", "\x00", "ÿ"], k=rng.randint(0, 5))) for i in range(90)}
    texts |= {90: None, 91: "", 92: "a" * 49, 93: "a" * 50, 94: "a" * 5000, 95: "a" * 300_000, 96: "a" * 49 + "b", -5: pool[0]}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string")
    rows = remove_repeats(df).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == _expected(texts)
    assert remove_repeats(df.limit(0)).count() == 0


def test_common_passage_in_different_surroundings(spark, monkeypatch):
    """No sort takes in all stretches around a passage that most texts hold, and the result is the same."""
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 2_000)
    rng = random.Random(4)
    common = "".join(rng.choices("abcdé ", k=70))
    texts = {i: "".join(rng.choices("xyzü ", k=60)) + common + "".join(rng.choices("xyz ", k=60)) for i in range(300)}
    texts |= {300: "a" * 3000, 301: "b" + "a" * 2000, 302: texts[7], 303: texts[7][20:150] + "!"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sorted_bytes = spark.sparkContext.accumulator(0)
    compare = repeated_passages._compare

    def counted(batches):
        for batch in batches:
            sorted_bytes.add(batch["bytes"].nbytes)
            yield from compare(iter([batch]))

    monkeypatch.setattr(repeated_passages, "_compare", counted)
    rows = remove_repeats(df).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == _expected(texts)
    assert sorted_bytes.value < 10_000


def test_common_prefixes():
    text = np.frombuffer(b"banana\0ananas\0nab\0", np.uint8)
    order, interval = common_prefix_classes(text, 3)
    classes = {}
    for p, c in zip(order, interval, strict=True):
        classes.setdefault(c, []).append(int(p))
    assert sorted(sorted(c) for c in classes.values() if len(c) > 1) == [[1, 3, 7, 9], [2, 8]]
