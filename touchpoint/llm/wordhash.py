"""Words and word runs of many texts at once, as 64-bit hashes in numpy arrays.

A column of texts becomes one UTF-8 buffer in which a separator follows every text. A table of
256 entries says what each byte counts as (0 separates words), so folding case and cutting words
are array lookups; a word's hash is the difference of two prefix sums of a polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C13
_UNBASE = pow(_BASE, -1, 1 << 64)
_STEP = 4096


def byte_classes(separators: bytes, fold: bool = True) -> np.ndarray:
    """What each byte counts as in a word: A-Z as a-z if `fold`, the separators as 0."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # which UTF-8 has no use for
    if fold:
        table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


WHITE = b"\t\n\v\f\r "
#: Words end at ASCII white space.
SPACED = byte_classes(WHITE)
#: Words are ASCII letters, digits and everything outside ASCII.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """starts and ends: byte positions in the buffer; first: index of each text's first word, and their number."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice take about `most` bytes; a longer text stays whole, alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for row, n in enumerate(sizes.tolist()):
        if size and size + n > most:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, a newline after each, and where each starts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ended = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    return np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=2)
def _steps(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i for i under _STEP, and base**(_STEP * i) for i under n."""
    power = lambda b, k: np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(k - 1, b, np.uint64))])
    return power(base, _STEP), power(pow(base, _STEP, 1 << 64), n)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[0] = 0
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finisher)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair; values are bytes, and zeros at an end don't count."""
    blocks = 1 << max(0, len(values) // _STEP).bit_length()
    low, high = _steps(_BASE, blocks)
    weighted = _byte_values()[values]
    weighted *= (high[: len(values) // _STEP + 1, None] * low).ravel()[: len(values)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)])
    low, high = _steps(_UNBASE, blocks)
    return mix((sums[ends] - sums[starts]) * low[starts & (_STEP - 1)] * high[starts >> 12])


def words_of(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Words:
    """The words of a buffer of texts, in order."""
    folded = classes[data]
    edges = np.flatnonzero(np.diff(folded != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    return Words(starts, ends, stretch_hashes(folded, starts, ends), np.searchsorted(starts, offsets))


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `length` consecutive words of each text, and the index of each text's first.

    A text with fewer words, but at least one, has one run: all of its words.
    """
    n, counts = len(words.hashes), np.diff(words.first)
    joined = np.zeros(n, np.uint64)
    inside = np.arange(n) - np.repeat(words.first[:-1], counts)
    left = np.repeat(counts, counts) - inside
    for k in range(length):
        more = left > k
        nxt = words.hashes[np.minimum(np.arange(n) + k, n - 1)]
        joined = np.where(more, mix(joined * np.uint64(_BASE) + nxt), joined)
    keep = (left >= length) | (inside == 0)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    return joined[keep], np.concatenate([[0], np.cumsum(sizes)])
