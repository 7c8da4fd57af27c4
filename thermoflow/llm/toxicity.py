"""Toxic spans in texts, found by a linear-chain conditional random field over words.

Every word is clean or toxic.  What speaks for toxic is its spelling, as hashed
features of the whole word and of its beginnings, and the tag of the word
before it.  Labels come for whole documents only, so the words that the field
learns from are labelled by how much more often toxic documents hold them than
clean ones.  Forward and backward messages give each word's probability of
being toxic; together they give the document's score, and the likely ones are
the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.arrays import WORD_BYTE, mix, per_text, random_words, slices
from thermoflow.session import read_table

LABELLED = 10_000
"""Labelled rows of each label that are looked up among the documents, about."""
SAMPLE = 900
"""Texts of each label that the field is fitted on, about; how often features occur is counted over all texts given."""
LONGEST = 40_000
"""Bytes of the longest text that the field is fitted on; texts of any length are scored."""
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
BEGINNINGS = (4, 5, 6, 7, 8)
"""Bytes of the word beginnings that are features of their own."""
TELLING = 12
"""How many times more often toxic texts hold a feature than clean ones before its words are labelled toxic."""
STEPS = 25
LIKELY = 0.5
"""Probability from which a word belongs to an offending span."""


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_LOWER = _lower()


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and each text's first word with the end of the last."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    edge = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    crossed = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]]  # words of two texts side by side
    if len(crossed):
        starts, ends = np.union1d(starts, crossed), np.union1d(ends, crossed)
    return starts, ends, np.searchsorted(starts, offsets)


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashed features of every word, one row each; 0 stands for none."""
    lower = np.concatenate((np.zeros(8, np.uint8), _LOWER[data], np.zeros(8, np.uint8)))
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(lower, 8)[np.stack((starts + 8, ends))])
    first, last = eight.view("<u8")[..., 0]
    size = ends - starts
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    salts = random_words(len(BEGINNINGS) + 2, 71)
    short = np.minimum(size, 8)
    last = last >> (np.uint64(8) * (8 - short).astype(np.uint64))
    keys = [(first & masks[short]) * salts[0] + last * salts[1] + size.astype(np.uint64)]
    keys += [(first & masks[n]) * salt for n, salt in zip(BEGINNINGS, salts[2:], strict=True)]
    found = np.zeros((len(starts), len(keys)), np.int32)
    for i, (key, least) in enumerate(zip(keys, (1, *BEGINNINGS), strict=True)):
        found[:, i] = np.where(size >= least, mix(key) >> np.uint64(64 - FEATURE_BITS), 0)
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence of each feature for a toxic word, of each tag for the next one, and how word tags score a text."""

    weights: np.ndarray
    start: float
    follows: np.ndarray
    scale: float
    shift: float


def _message(x: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """What a neighbour whose log-odds are ``x`` says of a word."""
    return np.logaddexp(follows[0, 1], x + follows[1, 1]) - np.logaddexp(follows[0, 0], x + follows[1, 0])


def _chain(evidence: np.ndarray, firsts: np.ndarray, follows: np.ndarray, exact: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Messages from before and from after each word.

    Each pass hands all messages one word on.  They depend less and less on
    words farther away, so a few passes settle chains of any length.
    """
    first = np.zeros(len(evidence) + 1, bool)
    first[firsts] = True
    both = []
    for own, edge, table in ((evidence, first[:-1], follows), (evidence[::-1], first[:0:-1], follows.T)):
        message = np.zeros(len(own))
        while len(own):
            after = np.zeros(len(own))
            after[1:] = _message((own + message)[:-1], table)
            after[edge] = 0
            settled = np.abs(after - message).max() < exact
            message = after
            if settled:
                break
        both.append(message)
    return both[0], both[1][::-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _evidence(features: np.ndarray, weights: np.ndarray, start: float) -> np.ndarray:
    total = np.full(len(features), start)
    for column in features.T:
        total += weights[column]
    return total


def _most_toxic(log_odds: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A soft maximum of the log-odds of each text's words; very low without words.

    Several toxic words count a little more than one, but faint doubts about very many don't add up to a verdict.
    """
    return np.clip(per_text(np.logaddexp, 4 * log_odds, firsts, -40.0) / 4, -10, 10)


def _fit_field(features: np.ndarray, firsts: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights that make the words' tags most likely, by gradient steps of a size of their own for every weight."""
    weights, start, follows = np.zeros(FEATURES), np.full(1, -4.0), np.zeros((2, 2))
    passed = [np.full(x.shape, 1e-8) for x in (weights, start, follows)]
    later = np.ones(len(toxic), bool)
    later[firsts[:-1][firsts[:-1] < len(toxic)]] = False
    later = np.flatnonzero(later)
    pairs = np.bincount(2 * toxic[later - 1] + toxic[later], minlength=4).reshape(2, 2)
    for _ in range(STEPS):
        evidence = _evidence(features, weights, start[0])
        before, after = _chain(evidence, firsts, follows, 1e-3)
        wrong = _sigmoid(evidence + before + after) - toxic
        slope = sum(np.bincount(column, wrong, FEATURES) for column in features.T) + 0.3 * weights
        slope[0] = 0  # no feature
        left, right = (evidence + before)[later - 1], (evidence + after)[later]
        joint = np.exp(np.stack((0 * left, right, left, left + right)) + follows.reshape(4, 1) - np.logaddexp(0, left) - np.logaddexp(0, right))
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        slopes = slope, np.array([wrong.sum()]), expected - pairs + 0.5 * follows
        for own, change, so_far in zip((weights, start, follows), slopes, passed, strict=True):
            so_far += change**2
            own -= change / np.sqrt(so_far)
    return weights.astype(np.float32), float(start[0]), follows


def _fit_score(found: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn a text's log-odds into a probability of its label, by Newton steps."""
    columns, both = np.stack((found, np.ones(len(found)))), np.array([1.0, 0.0])
    for _ in range(40):
        chance = _sigmoid(both @ columns)
        bend = (columns * (chance * (1 - chance) + 1e-6)) @ columns.T + 2 * np.eye(2)
        step = np.linalg.solve(bend, columns @ (chance - toxic) + 2 * (both - (1, 0)))
        both = both - np.clip(step, -0.5, 0.5)  # full steps can overshoot where the labels are all but separate
    return float(max(both[0], 0.01)), float(both[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", toxic: str = "toxic", rows: int = LABELLED) -> DataFrame:
    """The documents of about ``rows`` labels of each kind, picked by a hash of the key, with their label.

    That bounds the labels, so they are sent to the documents and no text is shuffled.
    """
    sizes = {r[0]: r[1] for r in labels.where(F.col(toxic).isin(0, 1)).groupBy(toxic).count().collect()}
    share = F.when(F.col(toxic) == 1, min(1.0, rows / sizes.get(1, 1))).otherwise(min(1.0, rows / sizes.get(0, 1)))
    drawn = labels.where(F.col(toxic).isin(0, 1)).where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) < share * 1_000_003)
    return docs.drop(toxic).join(F.broadcast(drawn.select(key, toxic)), key)


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit the field on texts labelled 1 (toxic) or 0; rows without text or label take no part.

    Counts of features cover every labelled text.  The weights are fitted on
    about ``sample`` texts of each label, up to ``LONGEST`` bytes each, picked by
    a hash of the text; that bounds what reaches the driver.  Without texts of
    both labels every word is clean.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(toxic).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, FEATURES), np.int64)  # slot 0 counts texts
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for first, data, offsets in slices(batch.column(0)):
                starts, ends, firsts = _words(data, offsets)
                own = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)) * FEATURES
                seen = np.unique(_features(data, starts, ends) + own[:, None])
                seen = seen[seen % FEATURES != 0]
                label = labels[first : first + len(offsets) - 1]
                for kind in (0, 1):
                    found[kind] += np.bincount(seen[label[seen // FEATURES] == kind] % FEATURES, minlength=FEATURES)
                    found[kind, 0] += (label == kind).sum()
        some = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, found[0, some], found[1, some])], ["feature", "clean", "toxic"])

    counted = rows.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature")
    table = counted.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()  # a row per feature at most
    counts = np.zeros((2, FEATURES))
    counts[:, table["feature"].to_numpy()] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    sizes = counts[:, 0].copy()
    if not sizes.all():
        return ToxicityModel(np.zeros(FEATURES), -30.0, np.zeros((2, 2)), 1.0, 0.0)
    # Two standard deviations less than counted, so that rare words of toxic texts are not told apart by chance.
    telling = (counts[1] - 2 * np.sqrt(counts[1])) / sizes[1] >= TELLING * (counts[0] + 1) / sizes[0]
    telling[0] = False

    share = F.when(F.col("toxic") == 1, min(1.0, sample / sizes[1])).otherwise(min(1.0, sample / sizes[0]))
    drawn = rows.where(F.octet_length("text") <= LONGEST).where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= share * 1_000_003)
    fitted = drawn.dropDuplicates(["text"]).toArrow().sort_by("text")
    (_, data, offsets), *_ = slices(fitted["text"], limit=1 << 40)
    starts, ends, firsts = _words(data, offsets)
    features, labels = _features(data, starts, ends), fitted["toxic"].to_numpy()
    tags = (telling[features].any(axis=1) & np.repeat(labels == 1, np.diff(firsts))).astype(np.int64)
    # Every third text is kept from the field, to see how it scores texts that it has not learned from.
    learned = np.arange(len(labels)) % 3 != 0
    words = np.repeat(learned, np.diff(firsts))
    field = _fit_field(features[words], np.concatenate(([0], np.cumsum(np.diff(firsts)[learned]))), tags[words])
    found = _most_toxic(_toxic_words(features, firsts, ToxicityModel(*field, 1.0, 0.0)), firsts)
    scale, shift = _fit_score(found[~learned], labels[~learned])
    # Toxic texts are commoner in the sample than among all labelled ones.
    held = np.bincount(labels[~learned], minlength=2) + 1
    return ToxicityModel(*field, scale, shift + float(np.log(sizes[1] / sizes[0]) - np.log(held[1] / held[0])))


def _toxic_words(features: np.ndarray, firsts: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Log-odds of every word being toxic, given all words of its text."""
    evidence = _evidence(features, model.weights, model.start)
    before, after = _chain(evidence, firsts, model.follows)
    return evidence + before + after


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score", spans: str = "spans") -> DataFrame:
    """Add how likely each whole text is toxic, from 0 to 1, and its offending spans.

    A span is a run of toxic words: ``start`` and ``end`` in code points, the end
    exclusive.  Null texts and texts without words have no spans and a low score.
    Existing columns of the added names are replaced.
    """
    columns = [c for c in docs.columns if c not in (score, spans)]
    kept = docs.select(*columns)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, sizes, edges = [np.zeros(0)], [0], [np.zeros((2, 0), np.int32)]
            for _, data, offsets in slices(batch.column(columns.index(text))):
                starts, ends, firsts = _words(data, offsets)
                odds = _toxic_words(_features(data, starts, ends), firsts, model)
                scores.append(_sigmoid(model.scale * _most_toxic(odds, firsts) + model.shift))
                likely = np.flatnonzero(_sigmoid(odds) >= LIKELY)
                own = np.searchsorted(firsts, likely, side="right") - 1
                new = np.ones(len(likely) + 1, bool)
                new[1:-1] = (np.diff(likely) > 1) | (np.diff(own) > 0)
                begin, stop = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
                characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                base = characters[offsets[own[begin]]]
                edges.append(np.stack((characters[starts[likely[begin]]] - base, characters[ends[likely[stop]]] - base)).astype(np.int32))
                sizes += np.bincount(own[begin], minlength=len(offsets) - 1).tolist()
            pairs = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(edges, axis=1)], fields=list(span))
            found = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores)), found], names=[*columns, score, spans])

    schema = kept.withColumn(score, F.lit(0.0)).withColumn(spans, F.array().cast("array<struct<start:int,end:int>>")).schema
    return kept.mapInArrow(judge, schema)


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; the rest are held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = fit_toxicity(labelled_texts(docs, labels))
    scored = score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
