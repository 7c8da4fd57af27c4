"""Prepare a table of documents for language-model training.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents with the same columns; the last one
adds ``copy``.  ``run`` writes every stage's documents as Parquet to the
cluster's shared folder, so a lost executor repeats work of one stage alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.components import staged
from thermoflow.llm.decontamination import drop_leaks
from thermoflow.llm.language import fit_languages, identify_language
from thermoflow.llm.mixing import mixed_documents
from thermoflow.llm.near_duplicates import join_near_duplicates
from thermoflow.llm.personal_data import find_personal_data, redact
from thermoflow.session import read_table, run_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language; fill in a missing language."""
    judged = identify_language(docs, fit_languages(docs)).where(~F.col("rejected"))
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the least id, without an id only if none has one.

    Rows are told apart by a number of their own, since ids may be missing or repeated.
    """
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "corpus-rows")
    classes = join_near_duplicates(rows, "__row").select("__row", "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    # As many as documents: never broadcast.
    ranked = rows.select("__row", "doc_id").join(classes.hint("merge"), "__row").groupBy("class_id").agg(F.min(order).alias("first"))
    return rows.join(ranked.select("first.__row").hint("merge"), "__row", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    clean = redact(find_personal_data(docs, spans="__spans"), spans="__spans")
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every source's documents as often as its weight in the mix asks for."""
    return mixed_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` and return the mix."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = run_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
