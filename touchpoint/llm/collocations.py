"""Phrases whose words belong together, mined from a weighted de Bruijn graph of word runs.

The longest runs, of three words, are the edges of a graph; each leads from its first two words to its last two.
Tasks count only edges. How often a shorter run occurs follows from the flow through its node: all edges that leave
it, and the pieces of text that end there. Counts of all tasks then meet packed in columns, and those below the
least count go.

A node that one edge enters and one edge leaves, all three equally often, has no life of its own: such nodes are
compacted, so that a passage that is repeated word by word becomes one path. The runs of a path take their
counts from it, and only the ends of paths are looked up. Words and runs are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchpoint.llm.wordhash import buffer_of, byte_classes, mix, slices, words_of
from touchpoint.session import stored

LONGEST = 3
LEAST_COUNT = 10
#: A phrase goes if a longer one around it is at least so frequent, in percent of its own count.
COVERED_PERCENT = 50
PHRASES = 2000
UNKNOWN_LANGUAGE = "und"

PIECE_ENDS = b".,;:!?\n\v\f\r"
_WORDS = byte_classes(PIECE_ENDS + b" \t")
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
_LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1)).astype(np.uint8)

_SLICE = 8 << 20
#: Groups in which counts meet, for each shuffle partition; those of words are fewer.
_GROUPS, _GROUPS_A_WORD_GROUP = 4, 8
#: A word may be in a large part of all phrases; what is known of it goes to so many tasks.
_DEALS = 8
_CODEC = "zstd"
_PACKED = "part long, length int, rows long, counts binary, lang string, texts binary"
_COUNTED = "length int, run long, source long, target long, words array<long>, n long, lang string, text string"


def _run_ids(columns: list[np.ndarray]) -> np.ndarray:
    joined = columns[0]
    for column in columns[1:]:
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C13) + column)
    return joined


def _summed(columns: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct run (a line over all columns) stands, and the sum of its counts."""
    runs = _run_ids(columns)
    order = np.argsort(runs)
    runs = runs[order]
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])[: len(runs)])
    return order[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _edges(ids: np.ndarray, pieces: np.ndarray) -> list[np.ndarray]:
    """For each word, the run of LONGEST words that it begins, a column for each place; 0 beyond the end of the piece."""
    columns = [ids]
    for k in range(1, LONGEST):
        following = np.zeros_like(ids)
        following[:-k] = np.where(pieces[k:] == pieces[:-k], ids[k:], 0)
        columns.append(following)
    return columns


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words at these places in lower case, one after the other."""
    sizes = ends - starts
    places = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    return _LOWER[data[places]].tobytes()


def _packed(part: int, columns: list[np.ndarray], lang: str | None = None, texts: bytes = b"") -> dict:
    counts = np.stack(columns).astype(np.uint64)
    packed = lambda raw: pa.compress(raw, _CODEC, asbytes=True)
    return {"part": part, "length": len(columns) - 1, "rows": counts.shape[1], "counts": packed(counts.tobytes()), "lang": lang, "texts": packed(texts)}


def _unpacked(rows: list[dict]) -> np.ndarray:
    """The columns of several packed tables, one below the other."""
    width = rows[0]["length"] + 1
    raw = (pa.decompress(r["counts"], 8 * width * r["rows"], _CODEC, asbytes=True) for r in rows)
    return np.concatenate([np.frombuffer(r, np.uint64).reshape(width, -1) for r in raw], axis=1)


def _by_part(parts: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The lines of each part, those with one first word together, which packs well."""
    order = np.argsort((parts << np.uint64(40)) | (first >> np.uint64(24)))
    parts = parts[order]
    edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]])) if len(parts) else []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield int(parts[start]), order[start:end]


def _count_slice(part: pa.RecordBatch, groups: int) -> Iterator[dict]:
    """Packed counts of all runs of a few texts; words go to the parts below 0."""
    data, offsets = buffer_of(part.column("text"))
    words = words_of(data, offsets, _WORDS)
    if not len(words.starts):
        return
    langs = pc.dictionary_encode(pc.fill_null(part.column("lang"), UNKNOWN_LANGUAGE))
    salts = np.array([xxh64_intdigest(lang) for lang in langs.dictionary.to_pylist()], np.uint64)
    spoken = np.repeat(langs.indices.to_numpy(), np.diff(words.first))
    columns = _edges(mix(words.hashes ^ salts[spoken]), np.cumsum(_ENDS[data])[words.starts])
    at, counts = np.arange(len(words.starts)), np.ones(len(words.starts), np.int64)
    for length in range(LONGEST, 0, -1):
        lines, counts = _summed(columns[:length], counts)
        at, columns = at[lines], [c[lines] for c in columns[:length]]
        if length > 1:
            whole = np.flatnonzero(columns[-1])
            for number, chosen in _by_part(_run_ids(columns)[whole] % np.uint64(groups), columns[0][whole]):
                yield _packed(number, [*(c[whole[chosen]] for c in columns), counts[whole[chosen]]])
    word_groups = np.uint64(-(-groups // _GROUPS_A_WORD_GROUP))
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        own = np.flatnonzero(spoken[at] == code)
        for number, chosen in _by_part(columns[0][own] % word_groups, columns[0][own]):
            chosen = own[chosen]
            starts, ends = words.starts[at[chosen]], words.ends[at[chosen]]
            yield _packed(-1 - number, [columns[0][chosen], counts[chosen], ends - starts], lang, _texts(data, starts, ends))


def _merged_words(rows: list[dict]) -> Iterator[dict]:
    """Frequent words with their texts, and for each language the number of all words."""
    for lang in sorted({r["lang"] for r in rows}):
        own = [r for r in rows if r["lang"] == lang]
        ids, counts, sizes = _unpacked(own)
        texts = b"".join(pa.decompress(r["texts"], int(s), _CODEC, asbytes=True) for r, s in zip(own, _text_sizes(own, sizes), strict=True))
        ends = np.cumsum(sizes.astype(np.int64))
        lines, n = _summed([ids], counts.astype(np.int64))
        yield {"length": 0, "n": int(n.sum()), "lang": lang}
        for line, count in zip(lines[n >= LEAST_COUNT].tolist(), n[n >= LEAST_COUNT].tolist(), strict=True):
            text = texts[int(ends[line]) - int(sizes[line]) : int(ends[line])].decode()
            yield {"length": 1, "run": int(ids[line : line + 1].view(np.int64)[0]), "n": count, "lang": lang, "text": text}


def _text_sizes(rows: list[dict], sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(sizes, np.cumsum([0, *(r["rows"] for r in rows[:-1])]))


def _merged_runs(rows: list[dict]) -> pa.Table:
    """Frequent runs of one length, with the nodes they lead from and to."""
    *columns, counts = _unpacked(rows)
    lines, n = _summed(columns, counts.astype(np.int64))
    lines, n = lines[n >= LEAST_COUNT], n[n >= LEAST_COUNT]
    columns = [c[lines] for c in columns]
    signed = lambda ids: pa.array(ids.view(np.int64))
    words = pa.ListArray.from_arrays(np.arange(0, len(columns) * len(n) + 1, len(columns), dtype=np.int32), np.stack(columns, axis=1).ravel().view(np.int64))
    return pa.table(
        {
            "length": pa.array(np.full(len(n), len(columns), np.int32)),
            "run": signed(_run_ids(columns)),
            "source": signed(_run_ids(columns[:-1])),
            "target": signed(_run_ids(columns[1:])),
            "words": words,
            "n": pa.array(n),
            "lang": pa.nulls(len(n), pa.string()),
            "text": pa.nulls(len(n), pa.string()),
        }
    )


_SCHEMA = _merged_runs([_packed(0, [np.zeros(0)] * (LONGEST + 1))]).schema


def _merge(part: pa.Table) -> pa.Table:
    rows = part.to_pylist()
    if rows[0]["part"] < 0:
        return pa.Table.from_pylist(list(_merged_words(rows)), _SCHEMA)
    return pa.concat_tables(_merged_runs([r for r in rows if r["length"] == length]) for length in sorted({r["length"] for r in rows}))


def run_counts(docs: DataFrame) -> DataFrame:
    """Counts of the frequent runs of up to LONGEST words in `docs` (text, lang), in each language.

    Returns length, run (its id), source and target (ids of the run without its last and without its first word), words
    (ids) and n; for words their lang and text instead; and with length 0 the number of all words of each lang.
    """
    groups = _GROUPS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("part", pa.int64()), ("length", pa.int32()), ("rows", pa.int64()), ("counts", pa.binary()), ("lang", pa.string()), ("texts", pa.binary())])
        for batch in batches:
            for some in slices(batch, "text", _SLICE):
                yield pa.RecordBatch.from_pylist(list(_count_slice(some, groups)), kinds)

    return docs.select("text", "lang").mapInArrow(counted, _PACKED).groupBy("part").applyInArrow(_merge, _COUNTED)


def _path_heads(links: DataFrame) -> DataFrame:
    """(edge, head, steps): the first edge of each edge's path and the way to it, from `links` (edge, head) to the edge before.

    Ways double in every round, so that their number grows with the logarithm of the longest path.
    """
    heads = stored(links.withColumn("steps", F.lit(1)), "paths")
    while True:
        further = heads.select(F.col("edge").alias("head"), F.col("head").alias("first"), F.col("steps").alias("more"))
        if heads.join(further, "head", "left_semi").isEmpty():
            return heads
        joined = heads.join(further, "head", "left")
        heads = stored(joined.select("edge", F.coalesce("first", "head").alias("head"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "paths")


def compacted(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The paths of the graph: edges that always follow each other as one.

    `edges` (run, source, target, words, n), `nodes` (run, n). Returns source and target of the whole path, its words,
    n, and the counts of both end nodes, n_source and n_target. A path is no longer than the longest piece of text.
    """
    counts = lambda side: nodes.select(F.col("run").alias(side), F.col("n").alias(f"n_{side}"))
    known = stored(edges.join(counts("source"), "source").join(counts("target"), "target"), "edges")
    entering = known.where("n = n_target").select(F.col("target").alias("node"), F.col("run").alias("head"))
    leaving = known.where("n = n_source").select(F.col("source").alias("node"), F.col("run").alias("edge"))
    heads = _path_heads(entering.join(leaving, "node").select("edge", "head"))
    placed = known.join(heads, known["run"] == heads["edge"], "left")
    step = F.struct(F.coalesce("steps", F.lit(0)).alias("step"), "source", "target", "n_source", "n_target", "words")
    paths = placed.groupBy(F.coalesce("head", "run").alias("head"), "n").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    first, last = F.col("steps")[0], F.element_at("steps", -1)
    following = F.transform(F.slice("steps", F.lit(2), F.size("steps")), lambda s: F.element_at(s["words"], -1))
    return paths.select(
        first["source"].alias("source"), last["target"].alias("target"), F.concat(first["words"], following).alias("words"), "n",
        first["n_source"].alias("n_source"), last["n_target"].alias("n_target"),
    )


def _candidates(counts: DataFrame) -> DataFrame:
    """(words, a, first, rest) of all phrases that no longer one covers.

    first and rest are the counts of a phrase without its last and without its first word, null where these are single words.
    """
    nodes = counts.where(f"length = {LONGEST - 1}")
    paths = stored(compacted(counts.where(f"length = {LONGEST}"), nodes), "compacted")
    last = F.size("words") - LONGEST
    windows = paths.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("at"))
    longest = windows.select(
        F.slice("words", F.col("at") + 1, F.lit(LONGEST)).alias("words"),
        F.col("n").alias("a"),
        F.when(F.col("at") == 0, F.col("n_source")).otherwise(F.col("n")).alias("first"),
        F.when(F.col("at") == F.col("last"), F.col("n_target")).otherwise(F.col("n")).alias("rest"),
    )
    # nodes within a path are covered by it, so only those at its ends are left to compare
    ends = paths.select(F.explode(F.array("source", "target")).alias("run"), "n").groupBy("run").agg(F.max("n").alias("around"))
    inner = windows.where("at > 0").select(F.slice("words", F.col("at") + 1, F.lit(LONGEST - 1)).alias("words"))
    shorter = nodes.join(ends, "run", "left").where(f"around is null or 100 * around < {COVERED_PERCENT} * n").join(inner, "words", "left_anti")
    return longest.unionByName(shorter.select("words", F.col("n").alias("a"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("rest")))


def _score(a: str, left: str, right: str) -> str:
    exact = lambda x: f"cast({x} as decimal(15, 0))"
    return f"1000000bd * {exact(a)} * {exact(a)} div ({exact(left)} * {exact(right)})"


def collocations(docs: DataFrame) -> DataFrame:
    """The PHRASES best phrases of two and three words in each language of `docs` (text, lang; more columns are ignored).

    A phrase occurs at least LEAST_COUNT times and never reaches over a mark that ends a piece of text. Cut in two, its
    score is floor(1000000 * a * a / (l * r)), with a its own count and l and r those of the parts; the cut with the lowest
    score counts. Phrases that are mostly part of a longer one are left out.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.

    A null lang counts as UNKNOWN_LANGUAGE. Texts that are null or empty have no words; repeated rows count as often as they come.
    """
    counts = stored(run_counts(docs), "runs")
    candidates = stored(_candidates(counts).withColumn("phrase_id", F.xxhash64("words")), "candidates")
    words = counts.where("length = 1").select("run", "lang", "text", F.col("n").alias("count"), F.explode(F.sequence(F.lit(0), F.lit(_DEALS - 1))).alias("deal"))
    used = candidates.select("phrase_id", F.struct("a", "first", "rest").alias("of"), F.pmod("phrase_id", F.lit(_DEALS)).cast("int").alias("deal"), F.posexplode("words").alias("place", "run"))
    known = (
        used.join(words, ["run", "deal"])
        .groupBy("phrase_id", "of", "lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "text", "count"))).alias("words"))
        .select("lang", "of.*", F.array_join("words.text", " ").alias("phrase"), F.col("words")[0]["count"].alias("l"), F.element_at("words", -1)["count"].alias("r"))
    )
    cuts = F.expr("if(rest is null, array(struct(l, r)), array(struct(l, rest as r), struct(first as l, r)))")
    scored = known.select("lang", "phrase", "a", F.posexplode(cuts).alias("cut", "parts")).select("lang", "phrase", "a", "cut", "parts.*")
    scored = scored.withColumn("score", F.expr(_score("a", "l", "r")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "lowest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PHRASES)
    totals = counts.where("length = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
