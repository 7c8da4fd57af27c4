"""Token counts against the library's own encoding of whole texts."""

import os

import pyarrow.parquet as pq
import sentencepiece

from thermoflow.llm.token_counts import count_tokens, token_counts_query

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b   c    ", "▁", "x▁ y", "x ▁y ▁", "<s> hi </s> <unk>",
    "line\n\n  two\tthree\r\n", "é😀漢字   　x", "a" * 50_000, "ab " * 30_000, " " * 5_000, "ﬁ Ω é", "\x00\x01",
]


def _expected(texts):
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATH)
    return [len(pieces.encode(t or "")) for t in texts]


def test_counts_match_library(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    with open(PATH, "rb") as file:
        counted = count_tokens(df, file.read())
    got = {r.doc_id: r.n_tokens for r in counted.collect()}
    assert [got[i] for i in range(len(TEXTS))] == _expected(TEXTS)
    assert counted.limit(0).count() == 0


def test_documents(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{odd}/documents.parquet").to_pylist()}
    rows = token_counts_query(spark, odd).collect()
    assert dict(zip(texts, _expected(texts.values()))) == {r.doc_id: r.n_tokens for r in rows}
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) for r in rows)
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows)
