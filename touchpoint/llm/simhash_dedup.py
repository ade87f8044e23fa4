"""Near duplicates by SimHash fingerprints, searched with vantage-point trees.

A text's fingerprint has 64 bits: the majority, bit by bit, over the hashes of its runs of three
words, repeats included. Texts are linked if their fingerprints differ in DIFFERING bits at most.

Fingerprints are parted by their distance from vantage points: those within a radius go one way, the
others the other way. By the triangle inequality a pair that the radius separates has one member close
below it, so that only these members go both ways, and every pair meets somewhere. The upper levels of the
tree are laid out on a bounded sample and deal the fingerprints out to shards; every shard goes on
splitting its own until few are left, which are compared in full. A shard returns one link for each
fingerprint, to the least one of its group, however many pairs the group has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchpoint.llm.components import components
from touchpoint.session import stored

RUN_WORDS, SEED = 3, 42
DIFFERING = 2
#: Fingerprints that lay out the upper tree, at most, and those that a shard should hold.
SAMPLE, SHARD = 1 << 14, 1 << 15

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HASHES_AT_ONCE = 1 << 16
_LEAF = 256
_PAIRS_AT_ONCE = 1 << 22
#: Documents of one fingerprint are dealt out to so many tasks when they learn their group.
_DEALS = 16


def fingerprint(text: str | None) -> int:
    """The fingerprint of a text; 0 if it has no words."""
    words = (text or "").encode().translate(_LOWER).split()
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    starts = np.concatenate([[0], ends + 1])[: max(len(words) - RUN_WORDS + 1, min(len(words), 1))]
    ends = ends[RUN_WORDS - 1 :] if len(words) >= RUN_WORDS else ends[-1:]
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(starts), _HASHES_AT_ONCE):
        runs = map(joined.__getitem__, map(slice, starts[k : k + _HASHES_AT_ONCE].tolist(), ends[k : k + _HASHES_AT_ONCE].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view(np.uint64)[0])


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(text.as_py()) for text in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


class Split(NamedTuple):
    """Fingerprints at most `radius` bits from `vantage` go to `near`, others to `far`; both are splits or numbers of shards."""

    vantage: np.uint64
    radius: int
    near: Split | int
    far: Split | int


def _distances(prints: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ vantage).astype(np.int64)


def _best_split(prints: np.ndarray) -> tuple[np.uint64, int] | None:
    """The vantage point and radius whose larger side is least; None if no split makes both sides much smaller."""
    best = (0.8 * len(prints), None)
    for vantage in prints[:: max(1, len(prints) // 8)]:
        within = np.cumsum(np.bincount(_distances(prints, vantage), minlength=65))
        below = np.concatenate([np.zeros(DIFFERING, np.int64), within[:-DIFFERING]])
        larger = np.maximum(within, len(prints) - below)
        radius = int(larger.argmin())
        best = min(best, (larger[radius], (vantage, radius)), key=lambda found: found[0])
    return best[1]


def _sides(prints: np.ndarray, vantage: np.uint64, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of what goes to the near side and to the far side."""
    apart = _distances(prints, vantage)
    return apart <= radius, apart > radius - DIFFERING


def _laid_out(sample: np.ndarray, share: float, shards: Iterator[int]) -> Split | int:
    """The upper tree over `sample`, each of which stands for `share` fingerprints."""
    found = _best_split(sample) if len(sample) * share > SHARD and len(sample) > 2 * _LEAF else None
    if found is None:
        return next(shards)
    near, far = _sides(sample, *found)
    return Split(*found, _laid_out(sample[near], share, shards), _laid_out(sample[far], share, shards))


def _dealt(prints: np.ndarray, tree: Split | int) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that fingerprints go to."""
    if isinstance(tree, int):
        yield tree, prints
        return
    near, far = _sides(prints, tree.vantage, tree.radius)
    yield from _dealt(prints[near], tree.near)
    yield from _dealt(prints[far], tree.far)


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give each linked pair one label, the least of its group; labels point to members of the same group."""
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def _link(prints: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> None:
    """Unite the labels of all linked pairs among `rows` of `prints`."""
    found = _best_split(prints[rows]) if len(rows) > _LEAF else None
    if found:
        for side in _sides(prints[rows], *found):
            _link(prints, rows[side], labels)
        return
    step = max(1, _PAIRS_AT_ONCE // max(len(rows), 1))
    for start in range(0, len(rows), step):
        some = rows[start : start + step]
        a, b = np.nonzero(np.bitwise_count(prints[some][:, None] ^ prints[rows[start:]]) <= DIFFERING)
        _unite(labels, some[a], rows[start:][b])


def shard_links(shard: pa.Table) -> pa.Table:
    """Links (a, b) from each fingerprint of a shard to the least of its group, if that is another one."""
    prints = np.unique(shard["print"].to_numpy())
    labels = np.arange(len(prints))
    _link(prints.view(np.uint64), labels.copy(), labels)
    linked = labels != np.arange(len(prints))
    return pa.table({"a": prints[linked], "b": prints[labels[linked]]})


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all of `prints` (print, distinct) that differ in few bits."""
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLE).toArrow()["print"].to_numpy().view(np.uint64)
    tree = _laid_out(sample, total / max(len(sample), 1), iter(range(total + 1)))

    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, some in _dealt(batch.column("print").to_numpy().view(np.uint64), tree):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), shard)), pa.array(some.view(np.int64))], ["shard", "print"])

    return prints.mapInArrow(sharded, "shard long, print long").groupBy("shard").applyInArrow(shard_links, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """The fingerprint and group of every row of `docs` (doc_id, text; more columns are ignored).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the least doc_id of all documents
    that can be reached over links. Texts that are null, empty or white space have the fingerprint zero and are
    linked like any other. Repeated rows come back as often as they come. A null doc_id is greater than all others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    printed = stored(docs.select("doc_id", "text").mapInArrow(_fingerprinted, f"doc_id {kind}, print long"), "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id")).alias("first")
    classes = stored(printed.groupBy("print").agg(first), "classes")
    labels = components(stored(_links(classes.select("print")), "links"))
    grouped = classes.join(labels, classes["print"] == labels["node"], "left").select("print", "first", F.coalesce("label", "print").alias("label"))
    named = grouped.join(grouped.groupBy("label").agg(F.min("first").alias("first")).withColumnRenamed("first", "least"), "label")
    # a fingerprint may stand for a large part of all documents
    named = named.select("print", F.col("least.doc_id").alias("component_id"), F.explode(F.sequence(F.lit(0), F.lit(_DEALS - 1))).alias("deal"))
    dealt = printed.withColumn("deal", F.pmod(F.xxhash64("doc_id"), F.lit(_DEALS)).cast("int"))
    return dealt.join(named, ["print", "deal"]).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
