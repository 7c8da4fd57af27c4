"""The corpus pipeline: every stage's decisions hold in what it returns."""

import corpus_pipeline
from thermoflow.llm.decontamination import find_leaks
from thermoflow.llm.personal_data import find_personal_data


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    benchmark = spark.read.parquet(f"{odd}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, odd)
    assert mix.columns == [*docs.columns, "copy"]
    assert mix.where("text IS NULL").count() == 0 and mix.count() > 500
    assert find_leaks(mix, benchmark).count() == 0
    assert find_personal_data(mix).where("size(spans) > 0").count() == 0
    assert mix.groupBy("doc_id", "copy").count().where("count > 1").count() == 0


def test_empty_documents(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
    assert docs.count() == 0


def test_repeated_and_missing_ids(spark, odd):
    """One row of every text stays, with an id if any of its rows has one; the texts are made up for the test."""
    texts = [" ".join(f"d{i}w{j}" for j in range(30)) for i in range(9)]
    rows = [(i, texts[i]) for i in range(7)] + [(2, texts[2])] * 3 + [(None, texts[3])] * 2 + [(None, texts[7]), (None, texts[8])]
    rows += [(5, " ".join(f"other{j}" for j in range(30)))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, odd)
    found = [(r.doc_id, r.text) for r in docs.where("copy = 1").collect()]
    assert sorted(found, key=str) == sorted([*enumerate(texts[:7]), (None, texts[7]), (None, texts[8]), rows[-1]], key=str)
