"""Merkle proofs against trees built one node at a time."""

import hashlib
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from thermoflow.llm.merkle import fold_proof, manifest_query, prove_rows, row_digest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(leaves):
    """The root of a list of digests, and for each leaf the nodes left and right of its own at every level."""
    proofs, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        upper = []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            digests = [d for d, _ in run]
            for j, (_, under) in enumerate(run):
                for i in under:
                    proofs[i].append((digests[:j], digests[j + 1 :]))
            upper.append((_h(*digests), [i for _, under in run for i in under]))
        nodes = upper
    return nodes[0][0], proofs


def test_documents(spark, odd):
    docs = pq.read_table(f"{odd}/documents.parquet").to_pylist()
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = {r["doc_id"]: _h(*(_field(r[c]) for c in names)) for r in docs}
    sources = sorted({r["source"] for r in docs}, key=lambda s: (s is not None, (s or "").encode()))
    subroots, proofs = {}, {}
    for source in sources:
        ids = sorted(r["doc_id"] for r in docs if r["source"] == source)
        subroots[source], own = _tree([leaf[i] for i in ids])
        proofs |= dict(zip(ids, own, strict=True))
    root, upper = _tree([subroots[s] for s in sources])
    rows = {r.doc_id: r for r in manifest_query(spark, odd).collect()}
    assert len(rows) == len(docs)
    for doc in docs:
        row, proof = rows[doc["doc_id"]], proofs[doc["doc_id"]] + upper[sources.index(doc["source"])]
        assert (row.leaf, row.subroot, row.root) == (leaf[row.doc_id], subroots[doc["source"]], root)
        assert row.proof_sha256 == _h(*(d for left, right in proof for d in left + right))
        folded = row.leaf
        if zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and doc["text"] is not None:
            lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in doc["text"])
            folded = _h(*(_field(lowered if c == "text" else doc[c]) for c in names))
        for left, right in proof:
            folded = _h(*left, folded, *right)
        assert (row.folded_root, row.verified) == (folded, folded == root)


def test_any_number_of_leaves(spark):
    """Trees of one leaf, whole and broken runs, repeated and missing keys; and all rows of one group or none."""
    sizes = {"one": 1, "few": 5, "run": 16, "more": 17, "square": 256, "over": 258, None: 3}
    rows = [(None if i == 2 else i // 2, s, f"{s}{i}", "old") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").withColumn("digest", row_digest(F.col("text")))
    for some in (docs, docs.where("source = 'over'"), docs.where("source = 'one'"), docs.where("source = 'run'")):
        proved = prove_rows(some).withColumn("folded", fold_proof(F.col("digest"), F.col("proof"))).collect()
        assert sorted(r.text for r in proved) == sorted(r.text for r in some.collect())
        assert {r.folded for r in proved} == {r.root for r in proved} and len({r.root for r in proved}) == 1
    assert prove_rows(docs.limit(0)).count() == 0
