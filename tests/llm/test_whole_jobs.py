"""Whole corpus jobs over random texts, against plain Python: every row and every digest."""

import hashlib
import random
import re
from collections import Counter

import pytest

from touchpoint.llm import byte_pairs, jobs

WORDS = ["alpha", "Beta", "GAMMA", "d-e", "é", "ß8", "x.", "\x85", "#1", "日本", "ab\x00cd"]


def digest(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Texts over few words, copies with a few changes, passages of benchmark items, and secrets made up for the test."""
    draw = random.Random(11)
    words = lambda n: [draw.choice(WORDS) + draw.choice(("", str(draw.randrange(9)))) for _ in range(n)]
    bases = [words(n) for n in (2, 12, 40, 90, 90, 130)]
    # made-up credentials
    secrets = ["password: 'hunter22'", "API_KEY=abc", "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "token=secret=abcdef99"]
    docs = [None, "", " \n", "one"]
    for _ in range(160):
        text = list(draw.choice(bases)) if draw.random() < 0.7 else words(draw.randrange(60))
        for _ in range(draw.randrange(4)):
            text[draw.randrange(len(text) or 1) : 1] = [draw.choice(secrets)] if draw.random() < 0.3 else words(1)
        docs.append("".join(w + draw.choice((" ", " ", "\n", "  ")) for w in text))
    items = [(f"i{k}", " ".join(base[:n])) for k, (base, n) in enumerate(zip(bases, (2, 12, 15, 9, 30, 11)))]
    return dict(enumerate(docs)), [*items, ("i1", "one"), ("none", None), ("blank", "-- --")]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs, items = texts
    spark.createDataFrame([(k, t, "en") for k, t in docs.items()], "doc_id long, text string, lang string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality string, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def found(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_benchmark_hits(spark, texts, folder):
    split = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text))
    docs, items = texts
    want = {}
    for doc, text in docs.items():
        words, hit, held = split(text), set(), set()
        for item, passage in items:
            passage = split(passage)
            for i in range(max(1, len(passage) - 9) if passage else 0):
                window = passage[i : i + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        held.add(item)
        want[doc] = (len(words), len(hit), len(held), digest(sorted(held)), bool(hit))
    assert sum(w[4] for w in want.values()) > 20
    assert found(jobs.document_benchmark_hits(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_near_duplicate_groups(spark, texts, folder):
    sets = {}
    for doc, text in texts[0].items():
        words = re.findall(r"[^\x20\x09-\x0d]+", lowered(text))
        sets[doc] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    assert max(Counter(group.values()).values()) > 5
    want = {doc: (len(held), group[doc], group[doc] == doc) for doc, held in sets.items()}
    assert found(jobs.document_groups(spark, folder), "n_shingles", "component_id", "kept") == want


def test_secret_digests(spark, texts, folder):
    kinds = [
        ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24),
    ]
    want = {}
    for doc, text in texts[0].items():
        spans = []
        for order, (kind, pattern, least) in enumerate(kinds):
            flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "", flags) if len(m[1]) >= least]
        counts = Counter(kinds[order][0] for _, order, _ in spans)
        want[doc] = (*(counts[kind] for kind, _, _ in kinds), digest(s for _, _, s in sorted(spans)))
    assert all(any(w[k] for w in want.values()) for k in range(3))
    assert found(jobs.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_token_digests(spark, texts, folder):
    coder = byte_pairs.encoding(open(jobs.rank_file(), "rb").read())
    want = {}
    for doc, text in texts[0].items():
        ids = coder.encode_ordinary(text or "")
        want[doc] = (len(ids), digest(ids), hashlib.sha256((text or "").encode()).hexdigest())
    assert found(jobs.document_tokens(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == want
