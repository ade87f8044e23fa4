"""Near duplicates by min-max hashing.

Every text becomes the set of its distinct runs of three words. Under each of PERMUTATIONS random
orders of all runs a text keeps both its first and its last run, so one hash evaluation gives two
signature values; the share of equal values estimates the similarity of two sets without bias.
Signature values are banded: texts that agree on a whole band are candidates, and a candidate pair
is a link only if the full sets say so.

Texts with equal sets are one class throughout, so a text copied a million times is compared once.
In a bucket, every class is compared with the bucket's least one; classes that are still apart
after that are compared among themselves, in deals of about GROUP, dealt anew in every band. A deal
travels as its sets, each once, and only links leave it. A bucket of GROUP classes or less is thereby
compared completely.

Classes of larger buckets that are apart even then are joined by their rarest runs. With the runs of
every set in one order, rare ones first, the first run that two similar sets share stands near the
start of both, so a pair without such a run can't be a link, and no link is lost. What a large family
of pages has in common stands far behind, where it makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpoint.llm.components import components
from touchpoint.session import stored
from touchpoint.llm.wordhash import SPACED, buffer_of, mix, run_hashes, slices, words_of

RUN_WORDS = 3
SIMILAR_PERCENT = 85
#: A pair of the least similarity that counts misses all bands with a chance of 1 in 200,000.
PERMUTATIONS, BAND_VALUES = 60, 5
GROUP = 32

_SLICE = 1 << 20
_RUNS_AT_ONCE = 1 << 12
_SETS_AT_ONCE = 1 << 8
#: Runs are counted by the first bits of their hash. Runs that share a count are only ordered less well.
_COUNT_BITS = 18
#: Sets that meet at one run in one task, on the side that is dealt out.
_MEETING = 1 << 13


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each text, sorted, and where each text's begin."""
    runs, first = run_hashes(words_of(*buffer_of(texts), SPACED), RUN_WORDS)
    sets = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return np.concatenate([*sets, runs[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def _bands(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of band hashes for each set; no set may be empty."""
    draws = np.random.default_rng(11).integers(0, 1 << 63, (PERMUTATIONS, 2), dtype=np.uint64)
    values = np.empty((2 * PERMUTATIONS, len(first) - 1), np.uint64)
    for k, (flip, factor) in enumerate(draws):
        order = (members ^ flip) * (factor | np.uint64(1))
        values[2 * k] = np.minimum.reduceat(order, first[:-1])
        values[2 * k + 1] = np.maximum.reduceat(order, first[:-1])
    bands = np.empty((len(first) - 1, 2 * PERMUTATIONS // BAND_VALUES), np.uint64)
    for band in range(bands.shape[1]):
        joined = np.full(len(first) - 1, band, np.uint64)
        for row in values[band * BAND_VALUES : (band + 1) * BAND_VALUES]:
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C13) + row)
        bands[:, band] = joined
    return bands


def _class_ids(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set; 0 for the empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SLICE):
            members, first = _sets(part.column("text"))
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            bands = _bands(members, np.append(first[full], len(members))) if len(full) else np.zeros((0, 1), np.uint64)
            ends = np.zeros(len(sizes) + 1, np.int32)
            ends[1:][full] = bands.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("row_key"),
                    pa.array(sizes),
                    pa.array(_class_ids(members, first).view(np.int64)),
                    pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), bands.ravel().view(np.int64)),
                ],
                ["doc_id", "row_key", "n_shingles", "class", "bands"],
            )


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SLICE):
            members, first = _sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_class_ids(members, first).view(np.int64)),
                    pa.ListArray.from_arrays(first.astype(np.int32), members.view(np.int64)),
                ],
                ["class", "runs"],
            )


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    runs = lambda side: sets.select(F.col("class").alias(side), F.col("runs").alias(f"{side}_runs"))
    shared, both = F.size(F.array_intersect("a_runs", "b_runs")), F.size("a_runs") + F.size("b_runs")
    return (
        pairs.join(runs("a"), "a")
        .join(runs("b"), "b")
        .select("a", "b", shared.alias("shared"), both.alias("both"))
        .where(F.expr(f"100L * shared >= {SIMILAR_PERCENT}L * (both - shared)"))
        .select("a", "b")
    )


def _links_among(deal: pa.Table) -> pa.Table:
    """The links (a, b) among the classes of one deal (class, label, runs) whose labels differ."""
    node, label = deal["class"].to_numpy(), deal["label"].to_numpy()
    runs = deal["runs"].combine_chunks()
    sizes, values = runs.value_lengths().to_numpy(), runs.flatten().to_numpy()
    order = np.argsort(values)
    owner = np.repeat(np.arange(len(node)), sizes)[order]
    number = np.cumsum(np.diff(values[order], prepend=values[order[:1]]) != 0)
    shared = np.zeros((len(node), len(node)))
    for start in range(0, number[-1] + 1, _RUNS_AT_ONCE):
        low, high = np.searchsorted(number, [start, start + _RUNS_AT_ONCE])
        holds = np.zeros((_RUNS_AT_ONCE, len(node)), np.float32)
        holds[number[low:high] - start, owner[low:high]] = 1
        shared += holds.T @ holds
    linked = 100 * shared >= SIMILAR_PERCENT * (sizes[:, None] + sizes - shared)
    a, b = np.nonzero(np.triu(linked & (label[:, None] != label), 1))
    return pa.table({"a": node[a], "b": node[b]})


def _run_counts(sets: DataFrame) -> np.ndarray:
    """About how many of `sets` (runs) hold a run, by the first _COUNT_BITS bits of its hash."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << _COUNT_BITS, np.int64)
        for batch in batches:
            totals += np.bincount(_cells(batch.column("runs").flatten().to_numpy()), minlength=len(totals))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals[cells])], ["cell", "n"])

    found = sets.select("runs").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _COUNT_BITS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def _cells(runs: np.ndarray) -> np.ndarray:
    return (runs.view(np.uint64) >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)


def _rarest_runs(sets: DataFrame) -> DataFrame:
    """(class, label, size, run, left) for the runs of `sets` (class, label, runs) at which a similar set can first meet it.

    left is the number of runs from this one to the end, rare ones first.
    """
    counts = _run_counts(sets)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SETS_AT_ONCE):
                part = batch.slice(start, _SETS_AT_ONCE)
                sizes = part.column("runs").value_lengths().to_numpy()
                runs = part.column("runs").flatten().to_numpy()
                owner = np.repeat(np.arange(len(sizes)), sizes)
                runs = runs[np.lexsort((runs, counts[_cells(runs)], owner))]
                size, left = sizes[owner].astype(np.int64), np.cumsum(sizes, dtype=np.int64)[owner] - np.arange(len(owner))
                near = 100 * left >= SIMILAR_PERCENT * size
                of = pa.array(owner[near])
                columns = [part.column("class").take(of), part.column("label").take(of), *map(pa.array, (size[near], runs[near], left[near]))]
                yield pa.RecordBatch.from_arrays(columns, ["class", "label", "size", "run", "left"])

    return sets.select("class", "label", "runs").mapInArrow(ranked, "class long, label long, size long, run long, left long")


def _pairs_apart(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of `sets` (class, label, runs) with different labels; all that are similar enough are among them.

    At a run, the sets of its most frequent label meet only those of other labels. The smaller set of a
    pair is dealt out by its class, and the larger one goes to every deal.
    """
    rarest = stored(_rarest_runs(sets), "rarest-runs")
    runs = (
        rarest.groupBy("run", "label")
        .agg(F.count("*").alias("n"))
        .groupBy("run")
        .agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("n"))
        .where("n > most.n")
        .select("run", F.col("most.label").alias("most"), F.expr(f"cast(ceil(n / {_MEETING}) as int)").alias("deals"))
    )
    met = stored(rarest.join(runs, "run"), "met-runs")
    deal = F.expr("cast(pmod(class, deals) as int)")
    small = met.where(f"{100 + SIMILAR_PERCENT} * left >= {2 * SIMILAR_PERCENT} * size").select(
        "run", F.when(F.expr("label = most"), -1 - deal).otherwise(deal).alias("deal"), *(F.col(c).alias(f"a_{c}") for c in ("class", "label", "size", "left"))
    )
    everywhere = F.expr("if(label = most, sequence(0, deals - 1), sequence(-deals, deals - 1))")
    large = met.select("run", F.explode(everywhere).alias("deal"), *(F.col(c).alias(f"b_{c}") for c in ("class", "label", "size", "left")))
    similar = (
        "a_label <> b_label and (a_size < b_size or a_size = b_size and a_class < b_class)"
        f" and {100 + SIMILAR_PERCENT} * least(a_left, b_left) >= {SIMILAR_PERCENT} * (a_size + b_size)"
    )
    alike = (small["run"] == large["run"]) & (small["deal"] == large["deal"]) & F.expr(similar)
    return small.join(large, alike).select(F.col("a_class").alias("a"), F.col("b_class").alias("b")).distinct()


def _sizes_agree(a: str | Column, b: str | Column) -> Column:
    """Sets whose sizes differ more can't be similar enough."""
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """`labels` (node, label) after `links` (a, b) have joined some of their components."""
    known = labels.select(F.col("node").alias("a"), F.col("label").alias("b"))
    return components(stored(known.unionByName(links), "links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every row of `docs` (doc_id, text; more columns are ignored).

    Returns doc_id, row_key (xxhash64 of doc_id and text), n_shingles (size of the set), component_id
    (least doc_id of the group) and kept. Links are transitive. Texts that are null, empty or white
    space have no runs and link with nothing; rows of one doc_id and text stand for one document, and
    of a doc_id that comes with several texts each is judged by its own. A null doc_id is greater than all others.
    """
    signed = stored(
        _keyed(docs).mapInArrow(
            _signed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, n_shingles long, class long, bands array<long>"
        ),
        "signatures",
    )
    id_order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    classes = signed.where("n_shingles > 0").groupBy("class").agg(
        F.min(F.struct(id_order.alias("first"), "n_shingles", "bands")).alias("of")
    )
    members = stored(
        classes.select("class", "of.first", "of.n_shingles", F.explode("of.bands").alias("bucket")), "buckets"
    )
    heads = (
        members.groupBy("bucket")
        .agg(F.min(F.struct("class", "n_shingles")).alias("head"), F.count("*").alias("size"))
        .where("size > 1")
    )
    shared = stored(members.join(heads, "bucket"), "shared-buckets")
    # the sets of classes that share a bucket, from one text of each
    texts = _keyed(docs).join(shared.select("first.row_key").distinct(), "row_key", "left_semi").select("text")
    sets = stored(texts.mapInArrow(_with_sets, "class long, runs array<long>").dropDuplicates(["class"]), "sets")

    stars = shared.where("class <> head.class").where(_sizes_agree("n_shingles", "head.n_shingles"))
    tried = stored(stars.select(F.col("head.class").alias("a"), F.col("class").alias("b")).distinct(), "pairs")
    labels = components(stored(_links(tried, sets), "links"))

    member = F.struct("class", F.coalesce("label", "class").alias("label"))
    deals = (
        shared.join(labels, shared["class"] == labels["node"], "left")
        .groupBy("bucket", F.expr(f"pmod(xxhash64(class, bucket), ceil(size / {GROUP}))").alias("deal"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .where("exists(members, m -> m.label <> members[0].label)")
        .select("members")
        .distinct()
    )
    dealt = stored(deals.select(F.xxhash64("members").alias("deal"), F.explode("members").alias("member")), "dealt")
    apart = dealt.select("deal", "member.*").join(sets, "class").groupBy("deal").applyInArrow(_links_among, "a long, b long")
    labels = _joined(labels, apart)

    large = shared.where(f"size > {GROUP}").join(labels, shared["class"] == labels["node"], "left").select("bucket", "class", F.coalesce("label", "class").alias("label"))
    mixed = large.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least <> most")
    apart = large.join(mixed, "bucket", "left_semi").select("class", "label").distinct()
    apart = stored(apart.join(sets, "class"), "apart")
    if not apart.isEmpty():
        labels = _joined(labels, _links(stored(_pairs_apart(apart), "pairs"), sets))

    grouped = classes.join(labels, classes["class"] == labels["node"], "left").select(
        "class", F.coalesce("label", "class").alias("label"), F.col("of.first").alias("first")
    )
    least = grouped.groupBy("label").agg(F.min("first").alias("least"))
    named = grouped.join(least, "label").select("class", "least")
    alone = F.col("least").isNull()
    return signed.join(named, "class", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        (alone | (F.col("row_key") == F.col("least.row_key"))).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each near-duplicate group, with all columns: that of the least doc_id.

    Repeated rows of one doc_id and text count as one.
    """
    kept = near_duplicates(docs).where("kept").select("row_key").distinct()
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("doc"))
    return rows.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi").select("doc.*")
