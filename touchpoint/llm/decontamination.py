"""Benchmark passages in training texts, found with an FM-index for every shard of the corpus.

Texts and benchmark items are compared word by word. An item's phrases are all its runs of
PHRASE_WORDS words. The corpus is indexed where it lies, in shards of about SHARD_BYTES, over the
words that any phrase uses; stretches of other words, which no phrase can span, shrink to a
separator. Nothing but the phrases moves between machines, in blocks of bounded size, of which one at
a time is in the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.session import stored
from touchpoint.llm.fm_index import SEPARATOR, FMIndex
from touchpoint.llm.spans import without_spans
from touchpoint.llm.wordhash import ALPHANUMERIC, Words, buffer_of, slices, words_of

PHRASE_WORDS = 10
SHARD_BYTES = 4 << 20
#: Text of the benchmark items that are searched at once, and so are sent to every machine together. Their
#: phrases take about ten times as much.
BLOCK_BYTES = 8 << 20

_FOUND = "n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<start:int,end:int>>"


class Phrases(NamedTuple):
    """words: hashes of all words, sorted, at least one; symbols: a row for each phrase, numbers in `words` from 1.

    items holds the items of phrase p at items_from[p] to items_from[p + 1].
    """

    words: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    items_from: np.ndarray


def _phrases(texts: pa.Array, ids: list[str]) -> Phrases:
    """The different phrases of items; one with fewer than PHRASE_WORDS words is one phrase."""
    found = words_of(*buffer_of(texts), ALPHANUMERIC)
    words, numbers = np.unique(found.hashes, return_inverse=True)
    counts = np.diff(found.first)
    item = np.repeat(np.arange(len(counts)), counts)
    left = found.first[1:][item] - np.arange(len(item))
    starts = np.flatnonzero((left >= PHRASE_WORDS) | (left == counts[item]))
    lengths = np.minimum(left[starts], PHRASE_WORDS)
    column = np.arange(PHRASE_WORDS)
    rows = np.where(column < lengths[:, None], np.append(numbers + 1, 0).astype(np.int32)[np.minimum(starts[:, None] + column, len(numbers))], np.int32(0))
    symbols, which = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), item[starts]], axis=1), axis=0) if len(starts) else np.zeros((0, 2), int)
    return Phrases(
        words if len(words) else np.zeros(1, np.uint64), symbols, (symbols > 0).sum(axis=1), np.array(ids, object)[pairs[:, 1]],
        np.searchsorted(pairs[:, 0], np.arange(len(symbols) + 1)),
    )


def phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The phrases of `benchmark` (item_id, text), in blocks of about BLOCK_BYTES of text, each fetched when its turn comes.

    Items without id or words have none; rows of one item_id add up. There is always a first block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    of_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        part = items.where(of_block == k).toArrow()
        yield _phrases(pa.concat_arrays([pa.array([], pa.string()), *part["text"].chunks]), part["item_id"].to_pylist())


def _occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase number, number of its first word) of all occurrences in a shard."""
    at = np.minimum(np.searchsorted(phrases.words, words.hashes), len(phrases.words) - 1)
    symbols = np.where(phrases.words[at] == words.hashes, at + 1, SEPARATOR)
    # a separator after every text: phrases don't run from one into the next
    symbols = np.insert(symbols, words.first[1:], SEPARATOR)
    number = np.insert(np.arange(len(words.hashes)), words.first[1:], -1)
    # runs of known words that can hold the shortest phrase
    edges = np.flatnonzero(np.diff(symbols != SEPARATOR, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.lengths.min(initial=PHRASE_WORDS)
    inside = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] + 1, -1)
    keep = np.cumsum(inside)[:-1] > 0
    phrase, position = FMIndex(symbols[keep], len(phrases.words)).find(phrases.symbols, phrases.lengths)
    return phrase, number[keep][position]


def _searched(part: pa.RecordBatch, phrases: Phrases) -> list[pa.Array]:
    """The columns of _FOUND, with what earlier blocks have found."""
    data, offsets = buffer_of(part.column("text"))
    words = words_of(data, offsets, ALPHANUMERIC)
    phrase, start = _occurrences(words, phrases)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + phrases.lengths[phrase], -1)
    earlier = part.column("hit_spans")
    if len(spans := earlier.flatten()):
        base = np.repeat(offsets[:-1], earlier.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        np.add.at(change, np.searchsorted(words.starts, spans.field("start").to_numpy() + base), 1)
        np.add.at(change, np.searchsorted(words.starts, spans.field("end").to_numpy() + base), -1)
    hit = np.cumsum(change)[:-1] > 0
    counted = np.concatenate([[0], np.cumsum(hit)])

    text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
    begins = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & (text == np.append(-1, text[:-1]))))
    stops = np.flatnonzero(hit & ~(np.append(hit[1:], False) & (text == np.append(text[1:], -1))))
    spans = pa.StructArray.from_arrays(
        [pa.array((edge - offsets[text[at]]).astype(np.int32)) for edge, at in ((words.starts[begins], begins), (words.ends[stops], stops))],
        ["start", "end"],
    )
    items = [set(x or ()) for x in part.column("item_ids").to_pylist()]
    pairs = np.unique(np.stack([text[start], phrase], axis=1), axis=0) if len(start) else np.zeros((0, 2), int)
    for row, p in pairs.tolist():
        items[row].update(phrases.items[phrases.items_from[p] : phrases.items_from[p + 1]])
    return [
        pa.array(np.diff(words.first)),
        pa.array(np.diff(counted[words.first])),
        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        pa.ListArray.from_arrays(np.searchsorted(text[begins], np.arange(part.num_rows + 1)).astype(np.int32), spans),
    ]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to `docs` (text and any other columns) what it holds of `benchmark` (item_id, text).

    n_words; n_hit, the words inside any occurrence of a phrase; item_ids, the items these phrases are
    from, as strings in order; hit_spans, the merged stretches from first to last word, in bytes of UTF-8.
    Columns of these names are replaced. A null text has no words.
    """
    added = [f.split()[0] for f in _FOUND.split(", ")]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(*kept, *(F.lit(None).cast(f.split()[1]).alias(f.split()[0]) for f in _FOUND.split(", ")))
    sent = None
    for block in phrase_blocks(benchmark):
        if sent:
            # so that no task holds the phrases of several blocks
            rows = stored(rows, "benchmark-hits")
            sent.unpersist()
        sent = docs.sparkSession.sparkContext.broadcast(block)
        del block

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", SHARD_BYTES):
                    columns = [*part.columns[: len(kept)], *_searched(part, sent.value)]
                    yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

        rows = rows.mapInArrow(search, rows.schema)
    return rows


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with benchmark passages cut out of `text`; a line break takes the place of each.

    A text that holds nothing else goes; all other rows stay, and so do all other columns.
    """
    found = benchmark_hits(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    left = F.when(F.size("hit_spans") > 0, without_spans(F.col("text").cast("binary"), F.col("hit_spans"), "\n"))
    return (
        found.where("n_hit = 0 or n_hit < n_words")
        .select("doc", F.coalesce(left, "text").alias("left"))
        .select(*(F.col("left").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
    )
