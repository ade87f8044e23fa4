"""Counts that tell prose from debris, for every text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.llm.wordhash import WHITE, buffer_of, byte_classes, mix, slices, stretch_hashes, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WINDOW = 3

_EXACT = byte_classes(WHITE, fold=False)
_BYTES = byte_classes(b"", fold=False)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_SLICE = 1 << 20


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks lie between each bound and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it stood earlier, and whether it stands anywhere else."""
    order = np.argsort(keys, kind="stable")
    same = np.append(False, keys[order][1:] == keys[order][:-1])[: len(keys)]
    earlier, anywhere = np.empty(len(keys), bool), np.empty(len(keys), bool)
    earlier[order] = same
    anywhere[order] = same | np.append(same[1:], False)[: len(keys)]
    return earlier, anywhere


def _counts(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = buffer_of(texts)
    words = words_of(data, offsets, _EXACT)
    number = np.arange(len(texts), dtype=np.uint64)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = letters[words.ends] - letters[words.starts]

    ends = np.flatnonzero(data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    line_text = np.searchsorted(offsets, starts, side="right") - 1
    worded = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends, line_text = starts[worded], ends[worded], line_text[worded]
    again, _ = _repeats(mix(stretch_hashes(_BYTES[data], starts, ends) ^ mix(number[line_text] + np.uint64(1))))

    n, counts = len(words.hashes), np.diff(words.first)
    text = np.repeat(np.arange(len(texts)), counts)
    window = np.flatnonzero(np.repeat(words.first[1:], counts) - np.arange(n) >= WINDOW)
    joined = mix(number[text[window]] + np.uint64(1))
    for k in range(WINDOW):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C13) + words.hashes[window + k])
    _, elsewhere = _repeats(joined)
    repeated = np.zeros(n, bool)
    for k in range(WINDOW):
        repeated[window[elsewhere] + k] = True
    return [
        counts,
        _per_text(sizes, words.first),
        _per_text(_IS_SYMBOL[data], offsets),
        np.bincount(line_text[again], minlength=len(texts)),
        _per_text(repeated, words.first),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add COUNTS of the whole `text` to `docs`, replacing columns of these names; null has none of anything.

    Words are parted by ASCII white space. word_chars are the code points in words, n_symbols the
    characters of SYMBOLS, n_dup_lines the lines with a word that equal an earlier line, and
    n_repeat_words the words in windows of WINDOW words that occur twice or more.
    """
    kept = [c for c in docs.columns if c not in COUNTS]
    out = docs.select(*kept, *(F.lit(None).cast("long").alias(c) for c in COUNTS))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                found = [pa.array(c.astype(np.int64)) for c in _counts(part.column("text"))]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *found], names=part.schema.names)

    return out.mapInArrow(counted, out.schema)
