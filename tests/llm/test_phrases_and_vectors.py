"""Phrase mining, fingerprints and hard negatives on made-up rows, against plain Python."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from touchpoint.llm import collocations, hard_negatives, simhash_dedup

TEXTS = "doc_id long, text string, lang string, n int, run string, deal string"
VECTORS = "vec_id long, embedding array<double>, label int, rank string"


def folded(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


@pytest.fixture(scope="module")
def random_texts():
    """Texts over few words, so that runs repeat; passages that repeat word by word; and odd rows."""
    draw = random.Random(5)
    words = ["of", "The", "day", "ß", "日本", "a\x00b", "x-y", "$", "new", "york"]
    passage = " ".join(f"p{k}" for k in range(40))
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ":"]) for _ in range(draw.randrange(60)))
        rows.append((i, text + (passage if i % 9 == 0 else ""), draw.choice(["en", "fr", None]), 0, "", ""))
    rows += [(900, None, "en", 0, "", ""), (901, "", None, 0, "", ""), (None, passage * 3, "de", 0, "", ""), (902, " \t\n", "xx", 0, "", "")]
    return rows + rows[:20]


def phrases_by_hand(rows):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", folded(text)):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, of in counts.items():
        n, found = sum(a for run, a in of.items() if len(run) == 1), []
        longer = [run for run, a in of.items() if len(run) == 3 and a >= 10]
        for run, a in of.items():
            if len(run) == 1 or a < 10 or any(len(run) == 2 and run in (x[:2], x[1:]) and 2 * of[x] >= a for x in longer):
                continue
            score, k = min((10**6 * a * a // (of[run[:k]] * of[run[k:]]), k) for k in range(1, len(run)))
            found.append((-score, -a, " ".join(run).encode(), of[run[:k]], of[run[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:2000], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


def test_phrases_equal_plain_counts(spark, random_texts):
    found = collocations.collocations(spark.createDataFrame(random_texts, TEXTS).repartition(5))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = sorted(phrases_by_hand(random_texts))
    assert len(want) > 100 and sorted(map(tuple, found.collect())) == want


def test_repeated_passage_is_one_path(spark):
    passage = " ".join(f"p{k}" for k in range(30))
    docs = spark.createDataFrame([(i, passage, "en", 0, "", "") for i in range(12)] + [(50, "p7 p8 other", "en", 0, "", "")], TEXTS)
    counts = collocations.run_counts(docs)
    paths = collocations.compacted(counts.where("length = 3"), counts.where("length = 2")).collect()
    # the node (p7, p8) occurs once more than the edges around it, and parts the passage
    assert sorted((len(p.words), p.n, p.n_source, p.n_target) for p in paths) == [(9, 12, 12, 13), (23, 12, 13, 12)]


def test_phrases_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], TEXTS)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 9_000_000_000_001, 9_000_000_000_007, 9_100_000_000_003
    row = spark.range(1).select(F.expr(collocations._score(f"{a}L", f"{l}L", f"{r}L")).alias("score")).first()
    assert row.score == 10**6 * a * a // (l * r)


def print_by_hand(text):
    words = re.findall("[^ \t-\r]+", folded(text))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints):
    """The least index of all that can be reached in steps of two bits at most."""
    prints, least = np.array(prints, np.uint64), np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    while True:
        after = np.where(near, least, len(prints)).min(axis=1)
        if (after == least).all():
            return least.tolist()
        least = after


def test_fingerprints_and_groups_equal_plain_ones(spark, random_texts):
    rows = [r for r in random_texts if r[0] is not None][:303]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.similar_documents(spark.createDataFrame(rows, TEXTS)).collect()}
    prints = [print_by_hand(r[1]) for r in rows]
    assert found == {r[0]: (f"{p:016x}", rows[g][0]) for r, p, g in zip(rows, prints, groups_by_hand(prints), strict=True)}
    assert found[900] == found[901] == found[902] and found[900][0] == "0" * 16


def test_repeated_rows_and_null_ids_of_fingerprints(spark, random_texts):
    docs = spark.createDataFrame([(3, "a b c d", None, 0, "", "")] * 2 + [(None, "A b  c d", None, 0, "", ""), (None, "other words here", None, 0, "", "")], TEXTS)
    found = sorted(((r.doc_id, r.component_id) for r in simhash_dedup.similar_documents(docs).collect()), key=repr)
    assert found == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert simhash_dedup.similar_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("family", ["spread", "dense"])
def test_trees_lose_no_link(spark, monkeypatch, family):
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 63, 1500, dtype=np.uint64)
    if family == "dense":  # all within few bits of each other, so that no vantage point parts them well
        prints = prints[:1] ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (3, 1500), dtype=np.uint64))
    close = prints[:700] ^ (np.uint64(1) << draw.integers(0, 64, 700, dtype=np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 700, dtype=np.uint64))
    prints = np.unique(np.concatenate([prints, close, np.zeros(1, np.uint64)]))
    monkeypatch.setattr(simhash_dedup, "SHARD", 300)
    monkeypatch.setattr(simhash_dedup, "_LEAF", 20)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    links = [(r.a, r.b) for r in simhash_dedup._links(table).collect()]
    place = {int(p): k for k, p in enumerate(prints.view(np.int64))}
    labels = np.arange(len(prints))
    simhash_dedup._unite(labels, np.array([place[a] for a, _ in links]), np.array([place[b] for _, b in links]))
    assert labels.tolist() == groups_by_hand(prints)


def test_scores_are_exact(spark):
    draw = np.random.default_rng(1)
    for largest in (3, 300, (1 << 26) - 1):
        a, b = draw.integers(-largest, largest + 1, (2, 40, 30))
        a[0], b[0] = largest, -largest
        want = a.astype(object) @ b.astype(object).T
        assert (hard_negatives.exact_scores(a, b, hard_negatives.moduli(30, largest)) == want).all()


def negatives_by_hand(rows):
    whole = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and abs(x) < 1e5 for x in vector):
            whole[vec_id] = min(whole.get(vec_id, (math.inf, [])), (label, [math.floor(256 * x) for x in vector]))
    for anchor in (i for i in whole if i % 10 == 0):
        score = lambda i: sum(x * y for x, y in zip(whole[anchor][1], whole[i][1]))
        ranked = sorted((-score(i), i) for i in whole if i != anchor)
        for p, positive in [r for r in ranked if whole[r[1]][0] == whole[anchor][0]][:5]:
            others = [r for r in ranked if whole[r[1]][0] != whole[anchor][0] and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
            yield from ((anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(others, 1))


@pytest.mark.parametrize("block", [1 << 13, 5])
def test_hard_negatives_equal_plain_ones(spark, monkeypatch, block):
    draw = random.Random(8)
    rows = [(i, [draw.choice([-0.5, 0.1, 0.25, 0.7]) for _ in range(6)], i % 3, "") for i in range(240)]
    rows += [(300 + i, [0.25] * 6, i % 4, "") for i in range(40)]  # many ties
    rows += [(400, None, 1, ""), (410, [0.5, None, 0.5], 1, ""), (420, [math.nan] * 6, 1, ""), (430, [math.inf] * 6, 1, ""), (440, [0.5] * 6, None, "")]
    rows += [(450, [], 1, ""), (460, [0.7, 0.7], 2, ""), (470, [1e300] * 6, 0, ""), (None, [0.5] * 6, 1, ""), *rows[:15], (10, [0.5] * 6, 9, "")]
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", block)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(4), F.col("vec_id") % 10 == 0)
    want = sorted(negatives_by_hand(rows))
    assert len(want) > 300 and sorted(map(tuple, found.collect())) == want


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).collect() == []
