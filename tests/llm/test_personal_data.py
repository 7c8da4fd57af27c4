"""Personal data against plain regular expressions; every value below is made up for the test."""

import hashlib
import re

from thermoflow.llm.personal_data import BASE_KINDS, find_personal_data, personal_data_query, redact

TEXTS = [
    None,
    "",
    "nothing here",
    "mail a.b@example.com_x@c.de now, call +1 (523) 555-1055.",
    "999.1.1.1.5 and 1.2.3.4.5.6.7.8 and 010.000.255.1",
    "card 4485 7593 8078 5391 139 and 4111-1111-1111-1111, 4111 1111 1111 1112",
    "é😀 x@y.zz, é +49 30 1234567 / +4111111111111111 5 5  4111111111111111",
    "account GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32",
    "a@b.c " * 700 + "12 " * 3000,
    "x" * 200_000 + "@" + "1." * 50_000 + "+" + " " * 100_000,
    "x@y" + ".z" * 100_000,
    "+1 2.3.4.5 6789 0123@host.org",
]


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _expected(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(int(x) for x in m[0].split(".")) > 255:
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and _luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(out)]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kind string")


def test_spans_match_plain_patterns(spark):
    # The plain e-mail pattern takes quadratic time on one long word, so that text is checked by its result alone.
    rows = {r.doc_id: r for r in find_personal_data(_frame(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        if i == 9:
            continue
        spans = [f"{s.kind}:{s.start}:{s.end}" for s in rows[i].spans if s.kind in BASE_KINDS]
        assert spans == _expected(text), text[:80]
    assert [s.kind for s in rows[9].spans] == ["email"] + ["ip"] * (len(rows[9].spans) - 1)
    assert [s.kind for s in rows[7].spans] == ["iban"] and rows[7].spans[0].score == 0.9
    assert rows[0].kind == "kept"


def test_redaction_removes_every_span(spark):
    found = redact(find_personal_data(_frame(spark, TEXTS)))
    rows = {r.doc_id: r.text for r in found.collect()}
    assert rows[0] is None and rows[2] == "nothing here"
    assert rows[3] == "mail [EMAIL][EMAIL] now, call [PHONE]."
    # One long run after the plus sign has too many digits for a phone number.
    assert rows[6] == "é😀 [EMAIL], é [PHONE] / +4111111111111111 5 5  [CARD]"
    assert rows[8] == "[EMAIL] " * 700 + "12 " * 3000
    assert "@" not in rows[11]


def test_documents_digest(spark, sf001):
    import pyarrow.parquet as pq

    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{sf001}/documents.parquet").to_pylist()}
    rows = personal_data_query(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = _expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r.n_phone == sum(s.startswith("phone") for s in spans)


def test_empty_table(spark):
    assert find_personal_data(_frame(spark, TEXTS).limit(0)).count() == 0
