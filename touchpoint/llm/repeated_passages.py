"""Passages that documents repeat from earlier ones, to the byte, found with suffix arrays.

A passage counts from LEAST bytes on. Every stretch of LEAST bytes is filed under the least hash of
its ANCHOR_BYTES-byte substrings, so equal stretches meet, wherever they come from. Neighbouring
stretches with one anchor form a piece. Substrings that a sample shows to be frequent are only chosen
where a stretch has no others, so what differs around a passage that many documents have is spread over
many anchors; that frequent anchors occur in several documents is known, so these never need to meet. Only pieces whose anchor occurs in several documents go on;
equal pieces become one, with the least document that holds them; if no other piece has a stretch of
it, that document is the first to hold all of it. All other pieces of a shard get a suffix array, in
which the suffixes that share LEAST bytes stand together; the least document among them is the first
to hold these bytes. What was found for a piece applies to all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpoint.session import stored
from touchpoint.llm.suffix_array import common_prefixes, suffix_array
from touchpoint.llm.wordhash import buffer_of, slices, stretch_hashes

LEAST = 50
ANCHOR_BYTES = 24
#: Text for each shard of anchors and of pieces.
SHARD_BYTES = 8 << 20

#: Texts of about SAMPLE_BYTES are looked through for frequent substrings: those in FREQUENT of them or more.
#: This decides where work is done, not what is found.
SAMPLE_BYTES = 4 << 20
FREQUENT = 16

_SLICE = 1 << 20
_PLACE_BITS = np.uint64(28)
#: Pieces with one anchor have less than 2 * LEAST bytes, so a short holds their size.
_ANCHORS = "shard long, doc array<long>, start array<int>, size array<short>, anchor array<long>"


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of the frequent ANCHOR_BYTES-byte substrings of `docs` (text_key, text) with `size` bytes, in order."""
    share = F.pmod(F.hash("text_key"), F.lit(1 + size // SAMPLE_BYTES)) == 0
    sample = docs.where(share & F.octet_length("text").between(LEAST, _SLICE)).dropDuplicates(["text_key"]).select("text").toArrow()
    seen = [np.zeros(0, np.uint64)]
    for batch in sample.to_batches():
        for text in batch.column("text"):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            start = np.arange(len(data) - ANCHOR_BYTES + 1)
            seen.append(np.unique(stretch_hashes(data, start, start + ANCHOR_BYTES)))
    hashes, texts = np.unique(np.concatenate(seen), return_counts=True)
    return hashes[texts >= FREQUENT]


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are among `known`, which is in order. Most are ruled out by their last 20 bits."""
    last = np.uint64((1 << 20) - 1)
    table = np.zeros(1 << 20, bool)
    table[known & last] = True
    found = table[hashes & last]
    at = np.flatnonzero(found)
    if len(at):
        found[at] = known[np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)] == hashes[at]
    return found


def _pieces(data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of all texts in a buffer, and the hashes of their anchors."""
    if len(data) < LEAST:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = stretch_hashes(data, start, start + ANCHOR_BYTES)
    # whether it is frequent decides, then the hash's upper bits, then the place; its bits wrap only within texts of over 256 MB
    below = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    rank = (hashes >> np.uint64(1)) | (_among(hashes, frequent).astype(np.uint64) << np.uint64(63))
    least, width = (rank & ~below) | (start.astype(np.uint64) & below), 1
    while width < LEAST - ANCHOR_BYTES + 1:
        step = min(width, LEAST - ANCHOR_BYTES + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    window = np.arange(len(least))
    anchor = window + ((least - window.astype(np.uint64)) & below).astype(np.int64)
    inside = np.flatnonzero(window + LEAST <= np.repeat(offsets[1:] - 1, np.diff(offsets))[: len(window)])
    anchor = anchor[inside]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
    last = np.append(first[1:], len(inside)) - 1
    return inside[first], inside[last] + LEAST, hashes[anchor[first]]


def _anchored(shards: int, frequent: np.ndarray):
    """Pieces by the shard of their anchor; those with frequent anchors go to further shards, dealt by where they come from."""

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                data, offsets = buffer_of(part.column("text"))
                start, end, anchor = _pieces(data, offsets, frequent)
                row = np.searchsorted(offsets, start, side="right") - 1
                shard = (anchor % np.uint64(shards)).astype(np.int64)
                shard[_among(anchor, frequent)] = shards + hash(part.column("doc")[0].as_py()) % shards
                order = np.argsort(shard, kind="stable")
                found, first = np.unique(shard[order], return_index=True)
                ends = np.append(first, len(order)).astype(np.int32)
                doc = part.column("doc").to_numpy()
                columns = (doc[row], (start - offsets[row]).astype(np.int32), (end - start).astype(np.int16), anchor.view(np.int64))
                lists = [pa.ListArray.from_arrays(ends, column[order]) for column in columns]
                yield pa.RecordBatch.from_arrays([pa.array(found), *lists], ["shard", "doc", "start", "size", "anchor"])

    return anchored


def _shared(shard: tuple[pa.Scalar], table: pa.Table, shards: int) -> pa.Table:
    """Of a shard of anchors, those that several documents have; in the further shards all do."""
    flat = {name: np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("doc", "start", "size", "anchor")}
    if shard[0].as_py() >= shards:
        return pa.table(flat)
    order = np.argsort(flat["anchor"], kind="stable")
    doc, anchor = flat["doc"][order], flat["anchor"][order]
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
    keep = order[np.repeat(several, np.diff(np.append(first, len(anchor))))]
    return pa.table({name: column[keep] for name, column in flat.items()})


def _joined(pieces: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All pieces in one byte array, a newline after each, and where each starts."""
    data = np.frombuffer(b"".join(piece + b"\n" for piece in pieces.to_pylist()), np.uint8)
    return data, np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy() + 1, dtype=np.int64)])


def _meeting(pieces: pa.ChunkedArray) -> np.ndarray:
    """Which pieces have a stretch of LEAST bytes that occurs a second time, by its hash."""
    data, offsets = _joined(pieces)
    stretches = np.diff(offsets) - LEAST
    of = np.repeat(np.arange(len(pieces)), stretches)
    start = np.arange(len(of)) + (offsets[:-1] - np.cumsum(stretches) + stretches)[of]
    hashes = stretch_hashes(data, start, start + LEAST)
    in_order = np.sort(hashes)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    found = np.zeros(len(pieces), bool)
    if len(twice):
        found[of[twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes]] = True
    return found


def _first_holders(table: pa.Table) -> pa.Table:
    """For the pieces of a shard, the stretches that a lesser document holds than some holder of the piece."""
    _, which, counts = np.unique(table["anchor"].to_numpy(), return_inverse=True, return_counts=True)
    meeting = counts[which] > 1
    meeting[meeting] = _meeting(table["piece"].filter(pa.array(meeting)))
    lone = table.filter(pa.array(~meeting & (table["least"].to_numpy() < table["most"].to_numpy())))
    whole = pa.table(
        {
            "key": lone["key"],
            "from": pa.array(np.zeros(len(lone), np.int32)),
            "to": pc.binary_length(lone["piece"]).cast(pa.int32()),
            "holder": lone["least"],
        }
    )
    return pa.concat_tables([whole, _compared(table.filter(pa.array(meeting)))]) if meeting.any() else whole


def _compared(table: pa.Table) -> pa.Table:
    """The same, from the suffix array of all pieces."""
    data, offsets = _joined(table["piece"])
    symbols = np.append(data.astype(np.int64) + 2, 0)
    symbols[offsets[1:] - 1] = 1
    order = suffix_array(symbols)
    same = common_prefixes(symbols, order)[order] >= LEAST

    piece = np.repeat(np.arange(len(table)), np.diff(offsets))
    holder = np.append(table["least"].to_numpy()[piece], np.iinfo(np.int64).max)[order]
    first = np.flatnonzero(~same)
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(holder, first), np.diff(np.append(first, len(order))))
    # stretches of a piece that follow one another and have the same first holder
    at = np.flatnonzero(np.arange(len(piece)) + LEAST < offsets[1:][piece])
    at = at[least[at] < table["most"].to_numpy()[piece[at]]]
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(least[at], prepend=-1) != 0) | (np.diff(piece[at], prepend=-1) != 0))
    start, end = at[new], at[np.append(new[1:], len(at)) - 1] if len(new) else at[new]
    of = piece[start]
    return pa.table(
        {
            "key": table["key"].to_numpy()[of],
            "from": (start - offsets[of]).astype(np.int32),
            "to": (end - offsets[of] + LEAST).astype(np.int32),
            "holder": least[start],
        }
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's stretches and take them out."""
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
            data = text.as_py().encode()
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, found.values.field("start").to_numpy(), 1)
            np.add.at(change, found.values.field("end").to_numpy(), -1)
            edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            edges = [0, *edges.tolist(), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        kinds = (pa.binary(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("text_key"), pa.array(kept, kinds[0]), pa.array(spans, kinds[1])],
            ["doc", "text_key", "kept", "spans"],
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents of `docs` (doc_id whole number, text) that lose some bytes, but not all.

    Returns doc, text_key, kept (the bytes that stay) and spans (what goes: start and end in bytes of
    UTF-8). A stretch goes if a document with a smaller doc_id has it too; a null doc_id is greater
    than all others below 2**62, and each text without an id is a document of its own. Rows of one doc_id don't count against each other. Of equal texts only the one
    with the least doc_id is compared and returned: see `first_copies`.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    copies = _keyed(docs).where(F.octet_length("text") >= LEAST)
    firsts = copies.join(first_copies(docs), ["text_key", "doc"], "left_semi").select("doc", "text_key", "text")

    anchors = firsts.select("doc", "text").mapInArrow(_anchored(shards, _frequent(copies, size)), _ANCHORS)

    def several(shard: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        return _shared(shard, table, shards)

    shared = stored(
        anchors.groupBy("shard").applyInArrow(several, "doc long, start int, size short, anchor long"), "shared-anchors"
    )
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size"))
    key = F.xxhash64("anchor", "piece").alias("key")
    pieces = stored(
        shared.join(copies, "doc")
        .select("doc", "text_key", "start", "anchor", piece.alias("piece"))
        .select("*", key),
        "pieces",
    )
    # the key follows from the piece, so it is made again instead of sent along
    different = pieces.groupBy("anchor", "piece").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).select("*", key)
    holders = stored(
        different.withColumn("shard", F.pmod("anchor", F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_first_holders, "key long, from int, to int, holder long"),
        "first-holders",
    )
    found = (
        pieces.select("doc", "text_key", "start", "key")
        .join(holders, "key")
        .where("holder < doc")
        # in the order of the keys by which `firsts` is dealt, so that the join below moves neither side again
        .groupBy("text_key", "doc")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))).alias("found"))
    )
    return firsts.join(found, ["text_key", "doc"]).mapInArrow(
        _cut, "doc long, text_key long, kept binary, spans array<struct<start:int,end:int>>"
    )


#: Rows without an id are numbered from here on, by their texts.
_UNNAMED = 1 << 62


def _order(text: Column) -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(_UNNAMED))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", _order(text).alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def first_copies(docs: DataFrame) -> DataFrame:
    """(text_key, doc) of the least document with each text."""
    return _keyed(docs).groupBy("text_key").agg(F.min("doc").alias("doc"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """What stays of each row's text, as bytes, if passages of smaller documents go.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256. A text of LEAST bytes or more that a
    smaller doc_id has in full goes as a whole. Null counts as empty.
    """
    digest = F.sha2("kept", 256).alias("kept_sha256")
    changed = repeated_passages(docs).select(
        "doc", "text_key", F.octet_length("kept").alias("n_kept"), F.size("spans").alias("n_spans"), digest
    )
    rows = _keyed(docs).select(
        "doc_id", "doc", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256")
    )
    first = first_copies(docs).withColumnRenamed("doc", "first")
    copied = (F.col("doc") > F.col("first")) & (F.col("n_bytes") >= LEAST)
    return (
        rows.join(first, "text_key")
        .join(changed.dropDuplicates(["doc", "text_key"]), ["doc", "text_key"], "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(copied, F.col("n_bytes")).otherwise(F.coalesce(F.col("n_bytes") - F.col("n_kept"), F.lit(0))).alias("n_removed"),
            F.when(copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "whole_sha256")).alias("kept_sha256"),
        )
    )
