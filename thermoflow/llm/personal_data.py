"""Find and redact personal data: patterns propose, checksums confirm, nearby words score.

Everything is built-in SQL functions evaluated row by row on whole texts, so
the operator is one pass over the scan with no shuffle and no Python.  The
patterns start only where a run of their characters starts and never give back
what they have read, so their time grows with the text's length alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.session import read_table


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _octets(match: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _mod_97(match: Column) -> Column:
    """International account number check: country and check digits moved last, letters as 10 to 35."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))


    def step(rest: Column, character: Column) -> Column:
        digit = character.between("0", "9")
        value = F.ascii(character) - F.when(digit, 48).otherwise(55)
        return (rest * F.when(digit, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans, leftmost first and without overlaps;
    ``confirm`` keeps those that pass; ``score`` rises by 0.3 when one of the
    ``context`` words (a regular expression) stands within ``NEARBY``
    characters, and spans scoring below ``least`` are dropped.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    context: str
    score: float = 0.6
    least: float = 0.0


NEARBY = 40

KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        r"(?i)\b(?:e-?mail|contact|write|mailto)\b",
        0.7,
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, r"(?i)\b(?:ip|host|server|address)\b"),
    # A run of digits, single spaces and dashes is one candidate; only runs of 12 to 19 digits can pass.
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        lambda match: F.call_function("luhn_check", _digits(match)),
        r"(?i)\b(?:card|credit|visa|pay(?:ment)?)\b",
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone_length, r"(?i)\b(?:phone|tel|call|mobile|fax)\b"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
        _mod_97,
        r"(?i)\b(?:iban|account|bank|transfer)\b",
    ),
)
"""Kinds in their order among spans that start together."""

BASE_KINDS = ("email", "ip", "card", "phone")

_BLOCK = 256
_SPANS = "array<struct<start:int,order:int,end:int,score:double>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each integer, all earlier ones combined, from 0; in blocks, so a long array costs little more than its length."""
    none = F.array().cast("array<int>")

    def running(part: Column) -> Column:
        return F.aggregate(
            part,
            F.struct(F.lit(0).alias("total"), none.alias("before")),
            lambda acc, x: F.struct(
                combine(acc["total"], x).alias("total"), F.concat(acc["before"], F.array(acc["total"])).alias("before")
            ),
        )

    numbers = F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda b: running(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))
    return _let(
        blocks,
        lambda within: F.flatten(
            F.zip_with(
                within,
                running(F.transform(within, lambda b: b["total"]))["before"],
                lambda b, base: F.transform(b["before"], lambda x: combine(x, base)),
            )
        ),
    )


def _kind_spans(text: Column, kind: Kind, order: int) -> Column:
    """Spans of one kind: start, order, end (code points, end exclusive) and score."""

    def placed(gaps: Column, found: Column, offsets: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            start = F.get(offsets, i) + F.length(F.get(gaps, i))
            around = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(NEARBY)), F.left(F.get(gaps, i + 1), F.lit(NEARBY)))
            score = F.lit(kind.score) + F.when(around.rlike(kind.context), 0.3).otherwise(0.0)
            kept = F.round(score, 2) >= kind.least
            if kind.confirm is not None:
                kept = kept & kind.confirm(match)
            return F.when(
                kept,
                F.struct(
                    start.alias("start"),
                    F.lit(order).alias("order"),
                    (start + F.length(match)).alias("end"),
                    F.round(score, 2).alias("score"),
                ),
            )

        return F.filter(F.transform(found, span), lambda s: s.isNotNull())

    steps = lambda gaps, found: F.zip_with(  # lengths of a gap and the match after it
        gaps, found, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0))
    )
    spans = _let(
        F.split(text, kind.pattern, -1),
        lambda gaps: _let(
            F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
            lambda found: _let(_before(steps(gaps, found), lambda a, b: a + b), lambda at: placed(gaps, found, at)),
        ),
    )
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array()).cast(_SPANS)


def find_personal_data(
    docs: DataFrame, text: str = "text", spans: str = "spans", kinds: Sequence[Kind] = KINDS
) -> DataFrame:
    """Add an array of the personal data in each whole text.

    Each element has ``kind``, ``start`` and ``end`` (code points, end
    exclusive) and ``score``, sorted by start, then by the order of ``kinds``.
    A null or empty text has no spans; a column already named ``spans`` is
    replaced; all other columns stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    names = F.array(*[F.lit(k.name) for k in kinds])
    found = F.array_sort(F.concat(*[_kind_spans(whole, k, i) for i, k in enumerate(kinds)]))
    return docs.withColumn(
        spans,
        F.transform(
            found,
            lambda s: F.struct(F.get(names, s["order"]).alias("kind"), s["start"], s["end"], s["score"]),
        ),
    )


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span by its kind in brackets, such as ``[EMAIL]``; overlapping spans become one.

    Texts without spans, null ones included, stay as they are.
    """
    block = 1024

    def cut(blocks: Column, start: Column, length: Column) -> Column:
        """Part of the text, read from the blocks that hold it."""
        held = F.slice(blocks, F.floor(start / block).cast("int") + 1, F.floor(length / block).cast("int") + 2)
        return F.substr(F.array_join(held, ""), start % block + 1, length)

    def replaced(blocks: Column, found: Column, reached: Column) -> Column:
        label = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        parts = F.transform(
            found,
            lambda s, i: F.when(
                s["start"] >= F.get(reached, i),
                F.concat(cut(blocks, F.get(reached, i), s["start"] - F.get(reached, i)), label(s)),
            ).otherwise(""),
        )
        last = F.array_max(F.transform(found, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), cut(blocks, last, F.length(text) - last))

    result = _let(
        F.regexp_extract_all(F.col(text), F.lit("(?s).{1,%d}" % block), F.lit(0)),
        lambda blocks: _let(
            _before(F.transform(F.col(spans), lambda s: s["end"]), F.greatest),
            lambda reached: replaced(blocks, F.col(spans), reached),
        ),
    )
    return docs.withColumn(text, F.when(F.size(spans) > 0, result).otherwise(F.col(text)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the base kinds' spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )
