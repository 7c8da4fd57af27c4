"""Language identification by nearest centroid over TF-IDF weighted letter triples.

A text is a vector of hashed byte triples of its letters, weighted by the
square root of the count and the inverse document frequency, at length one.
Each language has several centroids, so that prose, lists and short notes of
one language need not share one mean.  A text gets the language of the centroid
with the highest cosine, and is rejected when even that one is farther away
than texts of that language are when cut to about the same length: a few letters
are never very similar to a whole language, a page of it always is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.arrays import slices
from thermoflow.session import read_table

FEATURES = 4096
SAMPLE = 400
"""Labelled texts per language that the centroids are fitted on, about."""
CENTROIDS = 4
LENGTHS = 2 ** np.arange(11)
"""Numbers of letter triples that similarity is judged at; a text is held to the longest that it reaches."""
UNUSUAL = 0.01
"""Share of a language's labelled texts, the least similar ones, that does not decide what it accepts."""
MARGIN = 1.6
"""How many times less similar than the rest of them a text may be."""
UNKNOWN = "und"


def _letters() -> np.ndarray:
    table = np.full(256, 32, dtype=np.uint32)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters()
"""Bytes as features see them: lower case, and every other ASCII character a space."""


def _counts(data: np.ndarray, offsets: np.ndarray, most: int | None = None) -> np.ndarray:
    """Counts of hashed byte triples, one row per text; of its first ``most`` triples if given."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, FEATURES), np.float32)
    b = _LETTERS[data]
    triple = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)
    triple = (triple ^ (triple >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    text = np.repeat(np.arange(n), np.diff(offsets))
    inside = (text[:-2] == text[2:]) & ((b[:-2] != 32) | (b[1:-1] != 32))
    text, triple = text[:-2][inside], triple[inside]
    if most is not None:
        early = np.arange(len(text)) - np.searchsorted(text, np.arange(n))[text] < most
        text, triple = text[early], triple[early]
    cells = text * FEATURES + triple
    return np.bincount(cells, minlength=n * FEATURES).reshape(n, FEATURES).astype(np.float32)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, the language of each, the least cosine each accepts at each length, and the features' weights."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accepts: np.ndarray


def _length(counts: np.ndarray) -> np.ndarray:
    """Index of the longest of ``LENGTHS`` that each text reaches; -1 without any triple."""
    return np.searchsorted(LENGTHS, counts.sum(axis=1), side="right") - 1


def _accepted(cosines: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The least cosine one language accepts at each length, from its texts cut to those lengths.

    A length that fewer than a tenth of the texts reach is judged like the one before it.
    """
    least = np.zeros(len(LENGTHS), np.float32)
    for i in range(len(LENGTHS)):
        own = cosines[lengths == i]
        enough = len(own) > 0 and len(own) >= (lengths == 0).sum() / 10
        least[i] = np.quantile(own, UNUSUAL, method="lower") / MARGIN if enough else least[max(i - 1, 0)]
    return least


def _clusters(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length one by k-means on cosine, started from evenly spread members."""
    nearness = vectors @ vectors.mean(axis=0)
    centres = vectors[np.argsort(nearness, kind="stable")[np.linspace(0, len(vectors) - 1, k).astype(int)]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        means = [vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(k)]
        centres = np.stack([m / max(np.linalg.norm(m), 1e-12) for m in means])
    return centres


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit centroids on labelled texts; rows without a language or any letter take no part.

    Document frequencies cover every row.  The centroids are fitted on about
    ``sample`` texts of each language, picked by a hash of the text, which
    bounds what reaches the driver.  Without any labelled text the model has no
    centroids and knows no language.
    """
    rows = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang")
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                total += len(offsets) - 1
                found += (_counts(data, offsets) > 0).sum(axis=0)
        feature = np.arange(-1, FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(np.append(total, found))], ["feature", "n"])

    summed = rows.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n"))
    seen = {r[0]: r[1] for r in summed.collect()}  # one row per feature, whatever the corpus
    texts = seen.get(-1, 0)
    idf = np.array([np.log((1 + texts) / (1 + seen.get(i, 0))) + 1 for i in range(FEATURES)], np.float32)

    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(idf, np.zeros((0, FEATURES), np.float32), [], np.zeros((0, len(LENGTHS)), np.float32))
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, sample / size)).otherwise(share)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= share * 1_000_003)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(0)):
                found = _vectors(_counts(data, offsets), idf).astype(np.float32)
                packed = pa.array([v.tobytes() for v in found], pa.binary())
                langs = batch.column(1).slice(first, len(found))
                yield pa.RecordBatch.from_arrays([packed, langs], ["vector", "lang"])

    fitted = drawn.mapInArrow(vectors, "vector binary, lang string").toArrow()
    matrix = np.frombuffer(b"".join(fitted["vector"].to_pylist()), np.float32).reshape(-1, FEATURES)
    langs = np.array(fitted["lang"].to_pylist(), dtype=object)
    centroids = {}
    for name in sorted(set(langs)):
        own = matrix[langs == name]
        own = own[np.lexsort(own[:, :8].T)]  # rows come in any order; the centroids must not depend on it
        centroids[name] = _clusters(own, min(CENTROIDS, len(own))).astype(np.float32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(0)):
                langs = batch.column(1).slice(first, len(offsets) - 1)
                reached = _length(_counts(data, offsets))
                for i, most in enumerate(LENGTHS):
                    near = _vectors(_counts(data, offsets, int(most)), idf)
                    own = [float((v @ centroids[x].T).max()) for v, x in zip(near, langs.to_pylist(), strict=True)]
                    rows = pa.RecordBatch.from_arrays(
                        [langs, pa.array(np.full(len(own), i), pa.int32()), pa.array(own, pa.float64())], ["lang", "length", "cosine"]
                    )
                    yield rows.filter(pa.array(reached >= i))

    judged = drawn.mapInArrow(cut, "lang string, length int, cosine double").toArrow()
    of, lengths, cosines = (judged[c].to_numpy() for c in judged.column_names)
    accepts = [_accepted(cosines[of == x], lengths[of == x]) for x, centres in centroids.items() for _ in centres]
    names = [x for x, centres in centroids.items() for _ in centres]
    return LanguageModel(idf, np.concatenate(list(centroids.values())), names, np.stack(accepts))


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add the language of each whole text, the cosine to its nearest centroid, and ``rejected``.

    A null text or one without any letter is ``und`` with score 0 and
    rejected.  A text that is farther from its centroid than the model accepts
    at its length keeps the nearest language but is rejected.  Equally near centroids go to
    the first language in order.  Existing columns of the added names are replaced.
    """
    added = [lang, score, "rejected"]
    columns = [c for c in docs.columns if c not in added]
    lettered = docs.select(*columns, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = np.zeros(batch.num_rows)
            nearest = np.full(batch.num_rows, -1)
            least = np.zeros(batch.num_rows)
            if model.languages:
                for first, data, offsets in slices(batch.column(columns.index(text))):
                    counts = _counts(data, offsets)
                    near = _vectors(counts, model.idf) @ model.centroids.T
                    these = slice(first, first + len(near))
                    nearest[these], cosine[these] = near.argmax(axis=1), near.max(axis=1)
                    least[these] = model.accepts[nearest[these], np.maximum(_length(counts), 0)]
            known = np.asarray(batch.column(len(columns)).to_numpy(zero_copy_only=False), bool) & (nearest >= 0)
            names = [model.languages[i] if k else UNKNOWN for i, k in zip(nearest, known, strict=True)]
            cosine = np.where(known, np.clip(cosine, 0, 1), 0.0)
            rejected = ~known | (cosine < least)
            arrays = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(cosine), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, *added])

    schema = lettered.drop("__letters").select(
        "*", F.lit("").alias(lang), F.lit(0.0).alias(score), F.lit(False).alias("rejected")
    )
    return lettered.mapInArrow(predict, schema.schema)


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
