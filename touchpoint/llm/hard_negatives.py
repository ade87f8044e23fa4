"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Vectors are whole numbers, and scores are their exact inner products. Float32 matrix products are fast but
exact only for small numbers, so both sides are reduced modulo a few small primes, the remainders are
multiplied as matrices, and the signed score is put together from its remainders (a residue number
system with mixed-radix digits). There are as many primes as the largest component asks for.

Anchors go to all tasks in blocks of bounded size. Every task runs over its own rows and keeps the best few
for each anchor, so what is shuffled grows with the number of tasks, not of rows. A first pass finds each
anchor's positives, a second one the negatives whose scores lie in the window that a positive's score sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoint.session import stored

POSITIVES, NEGATIVES = 5, 10
#: A negative's score in percent of the positive's, at least and at most.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Anchors that are sent to the tasks at once.
ANCHORS_AT_ONCE = 1 << 13
#: Components of this size or more take no part: products of theirs may not fit 64 bits.
LARGEST = 1 << 26

_SCORES_AT_ONCE = 1 << 22
_EXACT_FLOAT = 1 << 24


class Anchors(NamedTuple):
    """A block of anchors: ids, labels, and their vectors as whole numbers, one a row."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def moduli(dimensions: int, largest: int) -> list[int]:
    """Primes for exact products of vectors whose components are `largest` in size at most, largest primes first.

    Remainders around zero keep every float32 sum whole, and the primes' product exceeds all scores' range.
    """
    found, room = [], 2 * dimensions * largest * largest + 1
    p = int(2 * (_EXACT_FLOAT / max(dimensions, 1)) ** 0.5)
    while room > 1:
        if p < 3:
            raise ValueError(f"vectors of {dimensions} dimensions are too long for exact scores")
        if all(p % d for d in range(2, int(p**0.5) + 1)):
            found.append(p)
            room = -(-room // p)
        p -= 1
    return found


def _centred(values: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo p between -p/2 and p/2."""
    return (values + p // 2) % p - p // 2


def exact_scores(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """All inner products of the rows of a with those of b, as 64-bit numbers."""
    digits, score, weight = [], np.zeros((len(a), len(b)), np.int64), 1
    for k, p in enumerate(primes):
        rest = (_centred(a, p).astype(np.float32) @ _centred(b, p).astype(np.float32).T).astype(np.int64)
        for digit, q in zip(digits, primes[:k], strict=True):
            rest = (rest - digit) % p * pow(q, -1, p) % p
        digits.append(_centred(rest, p))
        # the sum is right modulo 2**64 throughout, and so in the end
        score += digits[-1] * np.int64((weight + (1 << 63)) % (1 << 64) - (1 << 63))
        weight *= p
    return score


class BestRows:
    """The first `most` rows of each query so far: higher scores first, of equal ones the smaller id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.query = self.score = self.id = np.zeros(0, np.int64)
        self.least = np.full(queries, np.iinfo(np.int64).min)

    def add(self, scores: np.ndarray, ids: np.ndarray, eligible: np.ndarray) -> None:
        """Consider the rows `ids`; scores and eligible have a line for each query and a column for each row."""
        query, row = np.nonzero(eligible & (scores >= self.least[:, None]))
        query, score, ids = (
            np.concatenate(parts) for parts in ((self.query, query), (self.score, scores[query, row]), (self.id, ids[row]))
        )
        order = np.lexsort((ids, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < self.most]
        self.query, self.score, self.id = query[order], score[order], ids[order]
        last = place[place < self.most] == self.most - 1
        self.least[self.query[last]] = self.score[last]


def _share_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """floor(scores * percent / 100) without overflow."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(vectors), dimensions), np.int64)
    filled[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy()
    return filled


def _scored(batches: Iterator[pa.RecordBatch], anchors: Anchors, primes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids and labels of some rows at a time, with their scores for every anchor."""
    step = max(1, _SCORES_AT_ONCE // max(len(anchors.ids), 1))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            some = batch.slice(start, step)
            rows = _matrix(some.column("vector"), anchors.vectors.shape[1])
            yield some.column("vec_id").to_numpy(), some.column("label").to_numpy(), exact_scores(anchors.vectors, rows, primes)


def _first(found: DataFrame, query: list[str], most: int) -> DataFrame:
    """The first `most` rows of each query over all tasks, numbered from 1 as rank."""
    order = Window.partitionBy(*query).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _block_negatives(rows: DataFrame, anchors: Anchors, primes: list[int]) -> DataFrame:
    """Hard negatives for one block of anchors."""
    context = rows.sparkSession.sparkContext
    block = context.broadcast(anchors)

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = block.value
        best = BestRows(len(anchors.ids), POSITIVES)
        for ids, labels, scores in _scored(batches, anchors, primes):
            best.add(scores, ids, (anchors.labels[:, None] == labels) & (anchors.ids[:, None] != ids))
        yield pa.RecordBatch.from_arrays([pa.array(best.query), pa.array(best.id), pa.array(best.score)], ["anchor", "id", "score"])

    found = _first(rows.mapInArrow(positives, "anchor long, id long, score long"), ["anchor"], POSITIVES).toArrow()
    # one line for each place among an anchor's positives; where there is none, the window is empty
    scores = np.full((POSITIVES, len(anchors.ids)), -1)
    ids = np.zeros_like(scores)
    scores[found["rank"].to_numpy() - 1, found["anchor"].to_numpy()] = found["score"].to_numpy()
    ids[found["rank"].to_numpy() - 1, found["anchor"].to_numpy()] = found["id"].to_numpy()
    chosen = context.broadcast((ids, scores))

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, (positive_ids, positive_scores) = block.value, chosen.value
        windows = [(-_share_of(-of, LEAST_PERCENT), _share_of(of, MOST_PERCENT)) for of in positive_scores]
        best = [BestRows(len(anchors.ids), NEGATIVES) for _ in windows]
        for ids, labels, scores in _scored(batches, anchors, primes):
            others = anchors.labels[:, None] != labels
            for kept, (least, most) in zip(best, windows, strict=True):
                kept.add(scores, ids, others & (scores >= least[:, None]) & (scores <= most[:, None]))
        for kept, of_ids, of_scores in zip(best, positive_ids, positive_scores, strict=True):
            columns = [anchors.ids[kept.query], of_ids[kept.query], of_scores[kept.query], kept.id, kept.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    found = rows.mapInArrow(negatives, "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _first(found, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(vectors: DataFrame, anchor: Column, scale: float = 256.0) -> DataFrame:
    """Hard negatives for each positive of each anchor among `vectors` (vec_id, embedding, label; more columns are ignored).

    anchor: a condition on vec_id. Every component x counts as floor(scale * x). An anchor's positives are the first
    POSITIVES other rows of its label by score, of equal scores the smaller vec_id first; a positive's negatives are
    the first NEGATIVES rows of other labels whose scores lie between LEAST_PERCENT and MOST_PERCENT of its own.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null in vec_id, label or vector take no part, nor do those with a component that is null, not finite or
    of LARGEST and more. Shorter vectors are filled up with zeros. Of several rows with one vec_id the least counts.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    in_range = F.forall("embedding", lambda x: F.abs(x.cast("double") * F.lit(float(scale))) < LARGEST)
    valid = vectors.where(in_range & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = valid.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("of"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("of").alias("of")).select("vec_id", "of.*"), "vectors")
    size = rows.agg(
        F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("dimensions"),
        F.coalesce(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))), F.lit(0)).alias("largest"),
        F.count_if(anchor).alias("anchors"),
    ).first()
    primes = moduli(size.dimensions, size.largest)
    blocks = -(-size.anchors // ANCHORS_AT_ONCE)
    found = None
    for k in range(max(blocks, 1)):
        some = rows.where(anchor).where(F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))) == k).toArrow()
        matrix = _matrix(some["vector"].combine_chunks(), size.dimensions)
        negatives = _block_negatives(rows, Anchors(some["vec_id"].to_numpy(), some["label"].to_numpy(), matrix), primes)
        if blocks > 1:
            negatives = stored(negatives, "negatives")
        found = negatives if found is None else found.unionByName(negatives)
    return found
