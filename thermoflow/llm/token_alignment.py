"""Align the tokens that two vocabularies make of the same texts.

One vocabulary is byte-level BPE (the ``tokenizers`` library), the other a piece
vocabulary with byte fallback (``sentencepiece``).  Both libraries report which
characters a token covers; those offsets are coarse cuts, exact wherever a token
ends with a whole character.  Where a character is shared by several tokens, the
tokens' decoded bytes place the cuts inside it.  Byte positions where tokens of
both vocabularies end cut a text into groups, and the two tokens that end there
are linked.

Neither vocabulary joins a visible character to a space after it, so a text is
cut there and distinct stretches are aligned once, many at a time.  A Python
worker keeps their alignments for its later tasks, and when these grow too many,
those of stretches that it has met again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.arrays import slices
from thermoflow.llm.components import staged
from thermoflow.session import read_table

KNOWN_SIZE = 15_000_000
"""Characters of stretches, and 16 more for each, whose alignment a worker keeps; beyond it, rare ones are forgotten."""
_SLICE_BYTES = 500_000
_ROWS = 256
_TOGETHER = 500
"""Stretches encoded as one text."""
_LINKS = 500_000
"""Links counted or looked up at once."""
_GROUP_BYTES = 2_000_000
"""Bytes in a row group of staged links, so that a reader holds the links of some hundred texts, not of thousands."""
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_last_character = itemgetter(-1)


def _stretches(text: str) -> list[str]:
    """Cut a text, with a space before it, wherever a space or line end follows a visible character."""
    text = " " + text
    parts = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]
    if "\0" in text or any(map(str.isspace, map(_last_character, parts))):
        return _CUT.split(text)  # white space before a space or line end belongs to the same stretch
    return parts


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions in runs that start and extend as given, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class _Vocabulary:
    """What each token id stands for: its bytes, their number, and its id as text before each separator."""

    def __init__(self, tokens: list[bytes], last: str):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.inner = np.array([f"{i}," for i in range(len(tokens))], object)
        self.last = np.array([f"{i}{last}" for i in range(len(tokens))], object)

    def gives_back(self, ids: np.ndarray, raw: np.ndarray) -> bool:
        """Whether these tokens' bytes are those of a text."""
        return np.array_equal(self.bytes[_runs(self.starts[ids], self.sizes[ids])], raw)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _load(byte_level: str, pieces: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    import sentencepiece
    import tokenizers

    a = tokenizers.Tokenizer.from_str(byte_level)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    byte = _byte_of_character()
    names = [a.id_to_token(i) or "" for i in range(a.get_vocab_size())]
    own = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    a_tokens = [bytes(byte[c] for c in n) if all(c in byte for c in n) else n.encode() for n in names]
    b_tokens = [bytes([int(n[1:-1], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(own)]
    if any(_CUT.search(t.decode(errors="replace")) for t in a_tokens + b_tokens):
        raise ValueError("one of these vocabularies has tokens that cross words")
    return a, b, _Vocabulary(a_tokens, "|"), _Vocabulary(b_tokens, ";")


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


def _byte_ends(ids: np.ndarray, spans: np.ndarray, byte_at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte position where each token ends, from the characters that tokens cover and the bytes that they hold."""
    start, end = spans[:, 0], spans[:, 1]
    whole = (end > start) & (np.append(start[1:], end[-1]) >= end)  # the next token does not share its last character
    total = np.cumsum(sizes[ids])
    before = np.maximum.accumulate(np.where(whole, np.arange(len(ids)), -1))
    known = np.where(before >= 0, byte_at[end[before]] - total[before], 0)
    return known + total


def _with(values: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """Put more rows after the used ones, in an array that doubles when it is full."""
    if used + len(more) > len(values):
        values = np.concatenate((values[:used], np.zeros((used + 2 * len(more), *values.shape[1:]), values.dtype)))
    values[used : used + len(more)] = more
    return values


class _Alignments:
    """The alignments of distinct stretches met so far.

    A stretch starts with white space and ends before the next white space.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b, self.a_known, self.b_known = _load(byte_level, pieces)
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers = np.zeros((0, 4), np.int32)
        """Each stretch's tokens of both vocabularies, its links, and where these start."""
        self.links = np.zeros((0, 2), np.int32)
        self.n_links = 0
        self.again = np.zeros(0, bool)
        """Whether a stretch was met again in later texts."""
        self.size = 0

    def forget_rare(self) -> None:
        """Keep the stretches that were met again since the last time, or none if they take more than half the room."""
        kept = np.flatnonzero(self.again[: len(self.groups)])
        stretches, groups = list(self.place), self.groups
        stretches, groups = ([own[i] for i in kept.tolist()] for own in (stretches, groups))
        numbers = self.numbers[kept]
        links = self.links[_runs(numbers[:, 3], numbers[:, 2])]
        self.forget()
        if sum(map(len, stretches)) + 16 * len(stretches) <= KNOWN_SIZE // 2:
            self._keep(stretches, groups, *numbers[:, :3].T, links)

    def _add(self, stretches: list[str]) -> None:
        """Align stretches as one text; all but a single one must end in a visible character, so that no token changes.

        A stretch whose bytes a vocabulary does not give back gets -1 tokens.
        """
        stretches = [" a", *stretches]  # SentencePiece puts the first space there itself
        text = "".join(stretches)
        encoded = self.a.encode_batch([text], add_special_tokens=False)[0]
        mapped = self.b.encode(text[1:], return_type="offset_mapping")
        a_ids, b_ids = np.array(encoded.ids, np.int64), np.array(mapped["ids"], np.int64)
        raw = np.frombuffer(text.encode(), np.uint8)
        if not (self.a_known.gives_back(a_ids, raw) and self.b_known.gives_back(b_ids, raw)):
            if len(stretches) > 2:
                for stretch in stretches[1:]:
                    self._add([stretch])
            else:
                self._keep(stretches[1:], [""], *np.array([[-1], [0], [0]]), np.zeros((0, 2), np.int32))
            return
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        widths = 1 + (code_points > 0x7F) + (code_points > 0x7FF) + (code_points > 0xFFFF)
        byte_at = np.concatenate(([0], np.cumsum(widths)))
        a_ends = _byte_ends(a_ids, _spans(encoded.offsets), byte_at, self.a_known.sizes)
        b_ends = _byte_ends(b_ids, _spans(mapped["offsets"]) + 1, byte_at, self.b_known.sizes)
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_last, b_last = cuts[a_group] == a_ends, cuts[b_group] == b_ends
        # Every group's tokens of the first vocabulary, then those of the second.
        named = np.empty(len(a_ids) + len(b_ids), object)
        a_at = np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)
        b_at = np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, side="right")
        named[a_at] = np.where(a_last, self.a_known.last[a_ids], self.a_known.inner[a_ids])
        named[b_at] = np.where(b_last, self.b_known.last[b_ids], self.b_known.inner[b_ids])
        ends = byte_at[np.cumsum([len(s) for s in stretches])]
        a_edge, b_edge, edge = (np.searchsorted(x, ends, side="right") for x in (a_ends, b_ends, cuts))
        links = np.stack((a_ids[a_last], b_ids[b_last]), axis=1)[edge[0] :]
        named, edges = named.tolist(), (a_edge + b_edge).tolist()
        groups = ["".join(named[i:j]) for i, j in pairwise(edges)]
        self._keep(stretches[1:], groups, *(np.diff(x) for x in (a_edge, b_edge, edge)), links)

    def _keep(self, stretches, groups, n_a, n_b, n_links, links) -> None:
        used = len(self.groups)
        numbers = np.stack((n_a, n_b, n_links, self.n_links + np.cumsum(n_links) - n_links), axis=1)
        self.numbers = _with(self.numbers, used, numbers)
        self.again = _with(self.again, used, np.zeros(len(stretches), bool))
        self.links = _with(self.links, self.n_links, links)
        self.n_links += len(links)
        self.place.update(zip(stretches, range(used, used + len(stretches)), strict=True))
        self.groups += groups
        self.size += sum(map(len, stretches)) + 16 * len(stretches)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Each text's numbers of tokens, groups as text and number of links, and all links."""
        split = [_stretches(t) if t else [] for t in texts]
        flat = list(chain.from_iterable(split))
        places = np.fromiter(map(self.place.get, flat, repeat(-1)), np.int64, len(flat))
        unknown = places < 0
        self.again[places[~unknown]] = True
        missing = [flat[i] for i in np.flatnonzero(unknown).tolist()]
        new = dict.fromkeys(missing)
        together = [s for s in new if not s[-1].isspace()]
        for first in range(0, len(together), _TOGETHER):
            self._add(together[first : first + _TOGETHER])
        for stretch in new:
            if stretch[-1].isspace():
                self._add([stretch])
        places[unknown] = np.fromiter(map(self.place.__getitem__, missing), np.int64, len(missing))
        ends = np.concatenate(([0], np.cumsum([len(s) for s in split], dtype=np.int64)))

        def each(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[ends])

        whole = each(self.numbers[places, 0] < 0) == 0
        places = places[np.repeat(whole, np.diff(ends))]
        ends = np.concatenate(([0], np.cumsum(np.where(whole, np.diff(ends), 0))))
        named = list(map(self.groups.__getitem__, places.tolist()))
        groups = ["".join(named[i:j])[:-1] for i, j in pairwise(ends.tolist())]
        n_a, n_b, n_links, start = self.numbers[places].T
        links = self.links[_runs(start, n_links)]
        if self.size > KNOWN_SIZE:
            self.forget_rare()
        return each(n_a), each(n_b), groups, each(n_links), links


@lru_cache(maxsize=1)
def _alignments(byte_level: str, pieces: bytes) -> _Alignments:
    """The alignments that all tasks of a Python worker share."""
    return _Alignments(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Both vocabularies' tokens of each whole text, grouped where tokens of both end.

    ``byte_level`` is the content of a ``tokenizers`` JSON file, ``pieces`` that
    of a SentencePiece model.  Every text is encoded with a space before it and
    without added tokens; special tokens inside texts are plain text.  Returns,
    per input row, ``key``, the numbers of tokens ``n_a`` and ``n_b``,
    ``groups`` (such as ``a1,a2|b1;a3|b2,b3``) and, per group, the linked last
    tokens in ``link_a`` and ``link_b``.  Null and empty texts have no tokens,
    nor have texts whose bytes a vocabulary does not give back.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _alignments(byte_level, pieces)
        for batch in batches:
            for part in (batch.slice(at, _ROWS) for at in range(0, batch.num_rows, _ROWS)):
                for first, _, offsets in slices(part.column(1), _SLICE_BYTES):
                    texts = part.column(1).slice(first, len(offsets) - 1).to_pylist()
                    n_a, n_b, groups, n_links, links = known.align(texts)
                    ends = pa.array(np.concatenate(([0], np.cumsum(n_links))), pa.int32())
                    linked = [pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(links[:, i]))) for i in (0, 1)]
                    numbers = [pa.array(n) for n in (n_a, n_b)]
                    arrays = [part.column(0).slice(first, len(texts)), *numbers, pa.array(groups, pa.string()), *linked]
                    yield pa.RecordBatch.from_arrays(arrays, names=["key", "n_a", "n_b", "groups", "link_a", "link_b"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_a long, n_b long, groups string, link_a array<int>, link_b array<int>"
    return rows.mapInArrow(align, schema).withColumnRenamed("key", key)


def _parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole texts with at most ``_LINKS`` links in a list column, or a single text with more."""
    for batch in batches:
        ends = np.cumsum(batch.column(column).value_lengths().to_numpy())
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + _LINKS, side="right")))
            yield batch.slice(first, last - first)
            first = last


def _pairs(batch: pa.RecordBatch, a: int, b: int) -> np.ndarray:
    """The linked pairs of a batch as single numbers that sort by the second vocabulary's id."""
    high, low = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (b, a))
    return (high << 32) | low


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked over all texts: ``a``, ``b`` and ``links``.

    Linked tokens end together, so one ends in the other's bytes.  A table of all
    pairs therefore has at most as many rows as both vocabularies have bytes, or
    twice that where a byte has a token of its own as well: about a million for
    50,000 and 32,000 tokens, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _parts(batches, 0):
            found, times = np.unique(_pairs(batch, 0, 1), return_counts=True)
            pairs, place = np.unique(np.concatenate((pairs, found)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, times)), len(pairs)).astype(np.int64)
        columns = [pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(pairs >> 32, pa.int32()), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "links"])

    found = aligned.select("link_a", "link_b").mapInArrow(count, "a int, b int, links long")
    return found.groupBy("a", "b").agg(F.sum("links").alias("links"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned texts.

    ``count_sum`` adds up, over a text's links, how often their pair is linked in
    ``counts``; ``n_best`` is the number of links that are among the most
    frequent ones of their second token.  The links themselves are dropped.
    """
    table = counts.toArrow()  # bounded by the vocabularies, see link_counts
    pairs = (table["b"].to_numpy().astype(np.int64) << 32) | table["a"].to_numpy()
    order = np.argsort(pairs)
    pairs, times = pairs[order], table["links"].to_numpy()[order]
    of = pairs >> 32
    firsts = np.flatnonzero(np.diff(of, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(times, firsts), np.diff(np.append(firsts, len(of)))) if len(of) else times
    best = times == highest
    columns = [c for c in aligned.columns if c not in ("link_a", "link_b")]
    a, b = aligned.columns.index("link_a"), aligned.columns.index("link_b")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, a):
            place = np.searchsorted(pairs, _pairs(batch, a, b))
            ends = np.concatenate(([0], np.cumsum(batch.column(a).value_lengths().to_numpy())))
            sums = [np.concatenate(([0], np.cumsum(x[place]))) for x in (best.astype(np.int64), times)]
            added = [pa.array(np.diff(s[ends]), pa.int64()) for s in sums]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *added], names=[*columns, "n_best", "count_sum"])

    zero = F.lit(0).cast("long")
    schema = aligned.select(*columns, zero.alias("n_best"), zero.alias("count_sum")).schema
    return aligned.mapInArrow(score, schema)


def token_alignment_query(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the byte-level and the piece vocabulary's tokens of every document match, with a digest of the groups.

    ``folder`` holds both vocabularies and defaults to the one that ``TOKENIZER_DIR`` names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), byte_level, pieces)
    groups = F.size("link_a").cast("long")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = staged(
        aligned.select(
            "doc_id", "n_a", "n_b", groups.alias("n_groups"), groups.alias("n_links"), digest.alias("groups_sha256"), "link_a", "link_b"
        ),
        "token-alignment",
        _GROUP_BYTES,
    )
    return score_links(rows, link_counts(rows))
