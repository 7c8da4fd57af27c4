"""Top-k search against brute force."""

import numpy as np
import pyarrow.parquet as pq

from thermoflow.llm.top_k import nearest_vectors_query, top_k


def _brute(vectors, queries, k):
    out = set()
    for q, x in queries.items():
        scored = sorted((-int(np.dot(x, v)), i) for i, v in vectors.items() if i != q and len(v) == len(x))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_embeddings(spark, odd):
    rows = pq.read_table(f"{odd}/embeddings.parquet").to_pylist()
    vectors = {
        r["vec_id"]: np.floor(1024 * np.array(r["embedding"], float))
        for r in rows
        if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])
    }
    queries = {i: v for i, v in vectors.items() if i % 100 == 0}
    assert {tuple(r) for r in nearest_vectors_query(spark, odd).collect()} == _brute(vectors, queries, 10)


def test_ties_blocks_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    data = {i: rng.integers(-3, 4, 5).astype(float) for i in range(600)}
    data |= {i: np.ones(5) for i in range(600, 900)} | {900: np.ones(3), 901: np.full(3, 2.0)}
    rows = [(i, v.tolist(), "x") for i, v in data.items()]
    bad = [(902, None, "x"), (903, [None, 1.0, 1.0], "x"), (904, [float("nan")] * 5, "x"), (905, [], "x")]
    df = spark.createDataFrame(rows + bad, "vec_id long, vector array<double>, score string")
    found = top_k(df, df.where("vec_id % 50 = 0"), k=7, block=100, query_block=4)
    expected = _brute(data, {i: v for i, v in data.items() if i % 50 == 0}, 7)
    assert {tuple(r) for r in found.collect()} == expected
    assert top_k(df.limit(0), df).count() == 0
