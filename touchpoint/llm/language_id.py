"""Language identification by rank-order profiles.

A language's profile is its most frequent letter groups, in order of frequency. A text's own most
frequent groups are compared with every profile: each adds the distance between its two places
(its out-of-place distance), or PROFILE_SIZE if the profile lacks it. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchpoint.llm.wordhash import buffer_of, byte_classes, slices

#: Groups of up to three bytes of UTF-8, within a word and the gap at either end.
GROUP_BYTES = 3
PROFILE_SIZE = 1000
#: Places of a text that are compared.
TEXT_PLACES = 400
UNDETERMINED = "und"

_GAP = 0
_LETTERS = byte_classes(bytes(b for b in range(128) if not chr(b).isalpha()))
_SLICE = 1 << 19


class Profiles(NamedTuple):
    """languages: their names, sorted; groups: all groups of any profile, sorted; places: a row for each language."""

    languages: list[str]
    groups: np.ndarray
    places: np.ndarray


def _groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, group, count), sorted by the first two."""
    data, offsets = buffer_of(texts)
    letters = np.concatenate([np.zeros(1, np.uint8), _LETTERS[data]])
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != _GAP) | (letters[:-1] != _GAP)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    # the gap before a text's first word is the one that ended the text before
    owner = np.append(owner, owner[-1:])[keep] << np.uint64(8 * GROUP_BYTES)
    letters = letters[keep].astype(np.uint64) + np.uint64(1)
    gap, found = letters == 1, [(owner | letters)[letters != 1]]
    code = letters
    inside = np.ones(len(letters), bool)
    for n in range(2, GROUP_BYTES + 1):
        code = (code[:-1] << np.uint64(8)) | letters[n - 1 :]
        # no gap but at either end
        inside = inside[:-1] & (~gap[n - 2 : -1] if n > 2 else True)
        real = inside & ~(gap[: len(inside)] & gap[n - 1 :])
        found.append((owner[: len(code)] | code)[real])
    keys = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    counts = np.diff(first, append=len(keys))
    keys = keys[first]
    return keys >> np.uint64(8 * GROUP_BYTES), keys & np.uint64((1 << 8 * GROUP_BYTES) - 1), counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            chosen = batch.filter(pc.equal(batch.column("lang"), lang))
            for part in slices(chosen, "text", _SLICE):
                _, groups, counts = _groups(part.column("text"))
                order = np.argsort(groups, kind="stable")
                groups, counts = groups[order], counts[order]
                first = np.flatnonzero(np.diff(groups, prepend=groups[:1] + np.uint64(1)))
                totals = np.add.reduceat(counts, first) if len(first) else counts
                langs = pa.array([lang.as_py()] * len(first), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [langs, pa.array(groups[first].astype(np.int64)), pa.array(totals.astype(np.int64))],
                    ["lang", "letters", "n"],
                )


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Rank the letter groups of each language over all texts of `labelled` (text, lang).

    Rows without text or language teach nothing. What reaches the driver is PROFILE_SIZE rows for
    each language. Groups of equal frequency rank in byte order.
    """
    counts = (
        labelled.select("text", "lang")
        .where("text is not null and lang is not null")
        .mapInArrow(_counted, "lang string, letters long, n long")
        .groupBy("lang", "letters")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    ranked = counts.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).toPandas()
    languages, groups = sorted(ranked["lang"].unique()), np.unique(ranked["letters"].to_numpy(np.uint64))
    places = np.full((len(languages), len(groups)), PROFILE_SIZE, np.int64)
    rows = np.searchsorted(np.array(languages, object), ranked["lang"].to_numpy(object))
    places[rows, np.searchsorted(groups, ranked["letters"].to_numpy(np.uint64))] = ranked["place"] - 1
    return Profiles(languages, groups, places)


def _nearest(texts: pa.Array, profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """The nearest profile of each text, and how much nearer it is than the next: 0 to 1."""
    owner, groups, counts = _groups(texts)
    order = np.lexsort((groups, -counts, owner))
    owner, groups = owner[order].astype(np.int64), groups[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(texts)))[owner]
    top = place < TEXT_PLACES
    owner, groups, place = owner[top], groups[top], place[top]
    at = np.minimum(np.searchsorted(profiles.groups, groups), len(profiles.groups) - 1)
    known = profiles.groups[at] == groups
    distance = np.stack(
        [
            np.bincount(owner, np.where(known & (row[at] < PROFILE_SIZE), np.abs(row[at] - place), PROFILE_SIZE), len(texts))
            for row in profiles.places
        ],
        axis=1,
    )
    best = distance.argmin(axis=1)
    if distance.shape[1] == 1:
        return best, np.ones(len(texts))
    two = np.partition(distance, 1, axis=1)[:, :2]
    return best, 1 - two[:, 0] / np.maximum(two[:, 1], 1)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add `lang_pred` and `score` to `docs`, from `text` alone; columns of those names are replaced.

    score is 1 - d1 / d2 for the distances to the nearest language and to the next, so 0 means a tie,
    which the first language by name wins. A text that is null or has no letter gets `und` and 0, and so
    does every text if no language was learned.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    out = docs.select(*kept, F.lit(None).cast("string").alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not profiles.languages:
        return out.withColumn("lang_pred", F.lit(UNDETERMINED))
    names = pa.array(profiles.languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                best, score = _nearest(part.column("text"), profiles)
                columns = [*part.columns[: len(kept)], names.take(pa.array(best)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return out.mapInArrow(predict, out.schema).withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
        }
    )
