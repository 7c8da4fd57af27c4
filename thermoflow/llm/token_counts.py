"""Token counts of whole texts for a piece vocabulary, without making token ids.

A text is a list of pre-tokens, and no piece reaches across two of them, so a
text's token count is the sum over its distinct pre-tokens of how often each
occurs times its number of pieces.  Pieces are counted once per distinct
pre-token of a slice of documents and joined to the documents' frequencies in
the task that reads them: the corpus is never shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.session import read_table

SPACES = " ▁"
"""Characters the vocabulary takes as a space."""

PRE_TOKEN = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
"""Spaces with the word after them; at the end of a text, spaces alone."""

KNOWN = 200_000
"""Pre-tokens whose counts a task keeps between slices; the store starts anew beyond it."""


@cache
def _load(model: bytes):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    inside = re.compile("[^▁]▁")
    if any(inside.search(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())):
        raise ValueError("this vocabulary has pieces that cross words")
    return pieces


def _count(texts: list[str], pieces, known: dict[str, int]) -> list[int]:
    # The library puts one space before a text; here it is put before the split and taken off each pre-token.
    split = [PRE_TOKEN.findall(" " + t) if t else [] for t in texts]
    new = list({p for parts in split for p in parts if p not in known})
    known.update(zip(new, map(len, pieces.encode([p[1:] for p in new], num_threads=1)), strict=True))
    return [sum(map(known.__getitem__, parts)) for parts in split]


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, as SentencePiece encodes it without added tokens.

    ``model`` is the content of a SentencePiece model file.  A null or empty
    text has 0 tokens; a column already named ``tokens`` is replaced; all other
    columns and rows stay.
    """
    columns = [c for c in docs.columns if c != tokens]
    kept = docs.select(*columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _load(model)
        # A single space that ends a text has no word for the library's own space to stand before.
        last = len(pieces.encode("a ")) - len(pieces.encode("a"))
        alone = dict.fromkeys(SPACES, last)
        known = dict(alone)
        for batch in batches:
            texts = batch.column(columns.index(text))
            counts: list[int] = []
            for first in range(0, len(texts), 256):
                counts += _count(texts.slice(first, 256).to_pylist(), pieces, known)
                if len(known) > KNOWN:
                    known = dict(alone)
            arrays = [*batch.columns, pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, tokens])

    return kept.mapInArrow(count, kept.withColumn(tokens, F.lit(0).cast("long")).schema)


def token_counts_query(spark: SparkSession, tables_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``.

    ``model_path`` defaults to the 32,000-piece model in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(sized, model)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
