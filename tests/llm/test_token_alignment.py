"""Token alignment against both libraries' own encoding of whole texts, matched byte by byte."""

import hashlib
import os
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import tokenizers

from thermoflow.llm import token_alignment
from thermoflow.llm.token_alignment import align_tokens, token_alignment_query

FOLDER = os.environ["TOKENIZER_DIR"]
A = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
# Made-up texts with characters of several bytes, odd white space and strings that look like special tokens.
TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b   c    ", "x\n\n  two\tthree\r\n", "\n", "\nx", " \n x \n", "▁", "x ▁y",
    "<s> hi </s><|endoftext|> <unk>", "é😀漢字   　x 𝔘ab", "漢" * 300, "\x00\x01 a\x1c b\x1c\x1d", "a  b \n c\x85 d", "ﬁ Ω é", "ab " * 9_000,
]


@cache
def _bytes(token):
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in visible}
    table |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    return bytes(table[c] for c in token)


def _plain(text):
    """Tokens of both, groups, and linked pairs of one text."""
    raw = (" " + (text or "")).encode()
    a = A.encode(" " + (text or ""), add_special_tokens=False).ids
    b = B.encode(text or "")
    a_bytes = [_bytes(A.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(B.id_to_piece(i)[1:-1], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
        return [], [], "", []
    ends = []
    for parts in (a_bytes, b_bytes):
        at, own = 0, []
        for part in parts:
            at += len(part)
            own.append(at)
        ends.append(own)
    groups, links, i, j = [], [], 0, 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
        groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
        links.append((a[k - 1], b[m - 1]))
        i, j = k, m
    return a, b, ";".join(groups), links


def test_texts(spark):
    rows = [(i, t, "kept apart") for i, t in enumerate(TEXTS)] + [(None, "a b", ""), (3, "a b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        aligned = align_tokens(docs, a.read(), b.read())
    found = Counter((r.doc_id, r.n_a, r.n_b, r.groups, tuple(zip(r.link_a, r.link_b, strict=True))) for r in aligned.collect())
    expected = ((i, _plain(t)) for i, t, _ in rows)
    assert found == Counter((i, len(a), len(b), groups, tuple(links)) for i, (a, b, groups, links) in expected)
    assert aligned.limit(0).count() == 0


def test_documents(spark, odd):
    texts = {r["doc_id"]: _plain(r["text"]) for r in pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}
    counts = Counter(link for *_, links in texts.values() for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = token_alignment_query(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        a, b, groups, links = texts[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(links), len(links))
        assert r.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_links_are_handled_a_few_texts_at_a_time():
    sizes = np.array([0, 200_000, 0, 299_999, 2, 600_000, 0, *[1_000] * 1_200])
    links = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.arange(sizes.sum())))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(sizes))), links], names=["key", "links"])
    parts = list(token_alignment._parts(iter([batch, batch.slice(0, 0), batch.slice(3, 4)]), 1))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch, batch.slice(3, 4)]))
    assert all(p.num_rows == 1 or len(p.column(1).flatten()) <= 500_000 for p in parts)


def test_links_are_stored_in_small_row_groups(spark, tmp_path):
    rng = np.random.default_rng(5)
    words = np.array(["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(2_000)])
    texts = [" ".join(rng.choice(words, 3_000)) for _ in range(600)]
    pq.write_table(pa.table({"doc_id": range(600), "text": texts}), tmp_path / "documents.parquet")
    rows = token_alignment_query(spark, str(tmp_path))
    stored = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in rows.inputFiles()]
    groups = [m.row_group(i) for m in stored for i in range(m.num_row_groups)]
    assert sum(g.num_rows for g in groups) == rows.count() == 600
    assert max(g.total_byte_size for g in groups) < 4_000_000


def test_common_words_stay_known_in_later_tasks(monkeypatch):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        vocabularies = a.read(), b.read()
    monkeypatch.setattr(token_alignment, "KNOWN_SIZE", 20_000)
    token_alignment._alignments.cache_clear()
    aligned = Counter()
    add = token_alignment._Alignments._add
    monkeypatch.setattr(token_alignment._Alignments, "_add", lambda self, new: (aligned.update(new), add(self, new))[1])
    for task in range(20):
        known = token_alignment._alignments(*vocabularies)
        for part in range(5):
            # Made-up texts: the same words in all, with a hundred others that never come again.
            text = "common words é漢 " + " ".join(f"x{task}y{part}z{i}" for i in range(100))
            n_a, n_b, groups, n_links, links = known.align([text, None])
            a_ids, b_ids, expected, pairs = _plain(text)
            assert (n_a.tolist(), n_b.tolist(), groups, n_links.tolist()) == ([len(a_ids), 0], [len(b_ids), 0], [expected, ""], [len(pairs), 0])
            assert list(map(tuple, links.tolist())) == pairs
            assert known.size < 25_000
    token_alignment._alignments.cache_clear()
    assert [aligned[s] for s in (" common", " words", " é漢")] == [1, 1, 1]
    assert len(known.place) < 10_000
