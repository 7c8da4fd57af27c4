"""Words, shingles and hashes of whole Arrow text columns, computed with numpy.

Texts are handled as one run of UTF-8 bytes with offsets, a few megabytes at a
time, so that no Python object is made per word and memory stays bounded
whatever the batch size.  A text longer than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
"""Text bytes handled at once."""

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants for a seed."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _MULTIPLIER + np.uint64(seed)) | np.uint64(1)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _is_word_byte() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[ord("0") : ord("9") + 1] = True
    table[ord("a") : ord("z") + 1] = True
    table[ord("A") : ord("Z") + 1] = True
    table[128:] = True
    return table


WORD_BYTE = _is_word_byte()
"""Bytes that belong to words: ASCII letters and digits, and all of every non-ASCII character."""



def _byte_values() -> np.ndarray:
    values = np.where(WORD_BYTE, random_words(256, 11), np.uint64(0))
    values[65:91] = values[97:123]
    return values


_BYTE_VALUE = _byte_values()
"""What a byte counts in a word's hash: nothing outside words, and the same for both cases of an ASCII letter."""


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields the first row's index, the run's UTF-8 bytes, and each text's start
    in them with the end of the last (null: empty text).
    """
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each text's first word with the end of the last.

    The case of ASCII letters doesn't count.  A word is a longest run of word bytes; it never crosses two texts.
    """
    is_word = WORD_BYTE[data]
    before = np.empty_like(is_word)
    before[:1] = False
    before[1:] = is_word[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(is_word & ~before)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gaps = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    # Bytes between words count as 0, so only the word's own length needs distinct powers.
    values = _BYTE_VALUE[data[starts[0] :]] * powers(_MULTIPLIER, int(gaps.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words in each text, and each text's first one with the end of the last.

    A text of fewer words gives one shingle of all of them; one without words gives none.
    """
    count = np.diff(firsts)
    shingles = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    ends = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(ends[-1]) + np.repeat(firsts[:-1] - ends[:-1], shingles)
    until = np.repeat(firsts[1:], shingles)
    total = np.zeros(ends[-1], dtype=np.uint64)
    for j, factor in enumerate(random_words(n, 23)):
        here = at + j
        inside = here < until
        total += np.where(inside, words[np.where(inside, here, 0)] * factor, np.uint64(0)) if len(words) else 0
    return mix(total), ends


def per_text(reduce: np.ufunc, values: np.ndarray, ends: np.ndarray, empty) -> np.ndarray:
    """Reduce each text's run of values; texts without values get ``empty``."""
    out = np.full(len(ends) - 1, empty, dtype=values.dtype)
    some = np.flatnonzero(np.diff(ends))
    if len(some):
        out[some] = reduce.reduceat(values, ends[:-1][some])
    return out
