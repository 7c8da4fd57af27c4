"""Language identification: held-out accuracy and odd rows."""

import base64
import random
import string

import pyarrow.parquet as pq

from thermoflow.llm.language import fit_languages, identify_language, language_query


def test_held_out_accuracy(spark, sf001):
    langs = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{sf001}/documents.parquet").to_pylist()}
    rows = language_query(spark, sf001).collect()
    assert len(rows) == len(langs)
    held = [r for r in rows if r.held_out and langs[r.doc_id]]
    assert len(held) > 150
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.98 * len(held)
    assert sum(r.rejected for r in rows) <= 0.005 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(i, t, x) for i, (t, x) in enumerate(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("the cat and the dog", "en"), (None, "en"),
         ("", "de"), ("12 34 !?", None), ("the cat and the dog " * 20_000, None), ("zzqqxx wwkkvv", None), ("und die katze", None)]
    )]
    df = spark.createDataFrame(rows, "id long, text string, score string")
    model = fit_languages(df, lang="score")
    found = {r.id: r for r in identify_language(df, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 3, 4, 5, 6, 8)] == ["en", "de", "und", "und", "und", "en", "de"]
    assert [i for i in found if found[i].rejected] == [3, 4, 5, 7]
    nothing = fit_languages(df.limit(0), lang="score")
    assert {r.lang_pred for r in identify_language(df, nothing).collect()} == {"und"}
    assert identify_language(df.limit(0), model).count() == 0


def test_rejects_unknown_languages_and_noise(spark, sf001):
    """Texts of normal length in no fitted language; the noise is made up for the test."""
    rng = random.Random(3)
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. "
    texts = {"short": finnish, "long": finnish * 100}
    for n in (200, 2000, 8000):
        texts[f"letters {n}"] = "".join(rng.choices(string.ascii_lowercase + "     ", k=n))
        texts[f"base64 {n}"] = base64.b64encode(rng.randbytes(n)).decode()
    model = fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    df = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert [r.doc_id for r in identify_language(df, model).where("NOT rejected").collect()] == []
