"""The array code under the operators, against plain Python."""

import re
from collections import Counter
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchpoint.llm import decision_list, page_text, pseudonyms, severity, suffix_array, text_statistics
from touchpoint.llm.fm_index import FMIndex
from touchpoint.llm.wordhash import SPACED, buffer_of, run_hashes, words_of

TEXTS = st.lists(st.none() | st.text(st.sampled_from("aAb# \n\té\x00\x85")), max_size=6)


@given(st.lists(st.integers(1, 3), max_size=60), st.booleans())
@settings(deadline=None)
def test_suffix_array_and_common_prefixes(symbols, few):
    symbols = [*symbols, 0]
    text = np.array(symbols)
    if not few:
        text = np.where(text == 0, 0, text + suffix_array.FEW)
    order = suffix_array.suffix_array(text)
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    prefixes = suffix_array.common_prefixes(text, order)
    for a, b in zip(order, order[1:], strict=False):
        pairs = zip(symbols[a:], symbols[b:], strict=False)
        assert prefixes[b] == next((k for k, (x, y) in enumerate(pairs) if x != y), 0)


@given(st.lists(st.integers(0, 3), max_size=60), st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=3), min_size=1, max_size=5))
@settings(deadline=None)
def test_index_finds_every_occurrence(symbols, phrases):
    rows = np.array([p + [0] * (3 - len(p)) for p in phrases])
    phrase, at = FMIndex(np.array(symbols, int), 4).find(rows, np.array([len(p) for p in phrases]))
    want = {(k, i) for k, p in enumerate(phrases) for i in range(len(symbols)) if symbols[i : i + len(p)] == p}
    assert Counter(zip(phrase.tolist(), at.tolist(), strict=True)) == Counter(want)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_runs(texts):
    words = words_of(*buffer_of(pa.array(texts, pa.string())), SPACED)
    runs, first = run_hashes(words, 3)
    seen = {}
    for k, text in enumerate(texts):
        split = (text or "").encode().lower().split()
        want = [tuple(split[i : i + 3]) for i in range(max(1, len(split) - 2))] if split else []
        assert words.first[k + 1] - words.first[k] == len(split)
        assert len(want) == first[k + 1] - first[k]
        for run, value in zip(want, runs[first[k] : first[k + 1]].tolist(), strict=True):
            assert seen.setdefault(run, value) == value
    assert len(set(seen.values())) == len(seen)


@given(TEXTS)
@settings(deadline=None)
def test_statistics(texts):
    found = np.stack(text_statistics._counts(pa.array(texts, pa.string())), axis=1).tolist()
    for text, counts in zip(texts, found, strict=True):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert counts == [len(words), sum(map(len, words)), text.count("#"), sum(lines.values()) - len(lines), len(repeated)]


def test_permutation_keeps_the_format():
    assert {pseudonyms.permuted(v, 7, 9, b"key", "x") for v in range(63)} == set(range(63))
    # invented values
    text = "ann.b2@mail.example.com 4111 1111-11111111 10.0.0.7 +1 (017) 555-7713 2024-02-29 4111111111111112 2023-02-29 999.1.1.1"
    new, counts = pseudonyms.pseudonymized(f"{text} 4111111111111111", b"key")
    parts = new.split()
    assert counts == {"mail": 1, "card": 2, "ip": 1, "phone": 1, "date": 1, "iban": 0, "ssn": 0}
    assert re.fullmatch(r"[a-z]{3}\.[a-z]\d@mail\.example\.com", parts[0])
    card = re.sub(r"\D", "", "".join(parts[1:3]))
    assert card == parts[-1] != "4111111111111111" and pseudonyms.check_digit(card[:-1]) == card[-1]
    assert date.fromisoformat(parts[7]) != date(2024, 2, 29)
    assert parts[8:11] == ["4111111111111112", "2023-02-29", "999.1.1.1"]
    assert pseudonyms.pseudonymized(text, b"other key")[0] != pseudonyms.pseudonymized(text, b"key")[0]


@pytest.mark.parametrize(
    ("kind", "value", "form"),
    # invented values
    [
        ("date", "31.12.1999", r"(1[3-9]|2\d|3[01])\.(0[1-9]|1[0-2])\.(19|20)\d\d"),
        ("date", "12/31/1999", r"(0[1-9]|1[0-2])/(1[3-9]|2\d|3[01])/(19|20)\d\d"),
        ("date", "3/4/1999", r"[1-9]/[1-9]/(19|20)\d\d"),
        ("phone", "+44 20 7946 0958", r"\+44 \d\d \d{4} \d{4}"),
        ("phone", "+44 (0)20 7946 0958", r"\+44 \(0\)\d\d \d{4} \d{4}"),
        ("phone", "+33 1 23 45 67 89", r"\+33 \d \d\d \d\d \d\d \d\d"),
        ("phone", "+4930123456", r"\+49\d{8}"),
        ("phone", "4155550123", r"[2-9]\d\d[2-9]\d{6}"),
        ("iban", "GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
        ("iban", "DE89370400440532013000", r"DE\d{20}"),
        ("ssn", "123-45-6789", r"\d{3}-\d\d-\d{4}"),
    ],
)
def test_personal_values_in_many_forms(kind, value, form):
    new, counts = pseudonyms.pseudonymized(f"a {value}, 7 b", b"key")
    assert counts == dict.fromkeys(pseudonyms.KINDS, 0) | {kind: 1}
    found = new.removeprefix("a ").removesuffix(", 7 b")
    assert found != value and re.fullmatch(form, found)
    assert pseudonyms.pseudonymized(found, b"key")[1][kind] == 1


def test_pseudonyms_of_dates_differ():
    days = [f"{a}/{b}/2001" for a in range(1, 32) for b in range(1, 32) if min(a, b) <= 12]
    padded = [f"{a:02}/{b:02}/2001" for a in range(1, 10) for b in range(1, 10)]
    for written in (days, padded):
        assert len({pseudonyms.pseudonymized(day, b"key")[0] for day in written}) == len(written)


def test_what_is_no_personal_value_stays():
    # invented values
    text = "GB83 WEST 1234 5698 7654 32; 000-12-3456; 31.02.1999; 13/13/1999; 1700000000"
    assert pseudonyms.pseudonymized(text, b"key")[0] == text


def test_a_date_behind_a_phone_number():
    # invented values
    counts = pseudonyms.pseudonymized("+49 30 123456 2024-01-31, +4930123456 31.01.2024", b"key")[1]
    assert (counts["phone"], counts["date"]) == (2, 2)


def test_one_phone_in_several_forms():
    # invented values
    new = pseudonyms.pseudonymized("4155550123 (415) 555-0123 +1 415 555 0123 +14155550123", b"key")[0]
    digits = re.sub(r"\D", "", new)
    assert digits == digits[:10] * 2 + ("1" + digits[:10]) * 2


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<p>a<p>b <b>c</b>\n d<br>e", "a\n\nb c d\ne"),
        ("<ul><li>x<li>y<ol><li>z</ol></ul>", "- x\n- y\n  1. z"),
        ("<table><tr><th>Name<th>n<tr><td>bob smith<td>1<br>2</table>end", "Name       n\nbob smith  1\n           2\n\nend"),
        ("<title>t</title><script>'<p>'</script><i hidden>a</i><i style='display: none'>b</i>&lt;c&gt;<!-- d -->", "<c>"),
        ("<pre>a\n  b</pre></div></p>c", "a\n  b\n\nc"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<head><title>T</title><meta charset=x><h1>a</h1><p>b", "a\n\nb"),
        ("<html><head>\n<title>T</title>\nplain <b>text</b>", "plain text"),
        ("<head><style>x</style></head><body>a", "a"),
        ("<head><noscript><p>x</p></noscript><title>T</title><body>a", "a"),
        ("<p>a <textarea>\nb\n  c</textarea> d", "a b\n  c d"),
        ("<p>a <select><option>x<option selected>y<option>z</select> b", "a y b"),
        ("<p>a <select><option disabled>x<optgroup label=l><option>y</select> b", "a y b"),
        ("<select multiple><option>x<option selected>y</select>", "x\ny"),
        ("<p>a<svg> - <defs/><title>t</title><g><path d=''/><text>b <tspan>c</tspan></text></g><text>d</text></svg>", "a\nb c\nd"),
    ],
)
def test_page_text(html, text):
    assert page_text.page_text(html) == text


def test_rules_cover_what_is_bad():
    rows = np.random.default_rng(5).random((2000, len(decision_list.MEASURES)))
    bad = (rows[:, 0] > 0.8) | ((rows[:, 1] < 0.3) & (rows[:, 2] > 0.6))
    rules = decision_list.learn_rules(rows, bad)
    covered = np.any([decision_list._covers(rule, rows) for rule in rules], axis=0)
    assert (covered == bad).mean() > 0.97
    assert decision_list.learn_rules(rows, np.zeros(2000, bool)) == decision_list.learn_rules(rows[:0], bad[:0]) == []


def test_severity_rises_with_the_grade():
    # made up: a text of grade g holds g of three telling words
    rng = np.random.default_rng(5)
    grades = rng.integers(0, 3, 900)
    texts = [" ".join([*rng.choice(list("abcdefgh"), 5), *rng.permutation(["foul", "vile", "base"])[:g]]) for g in grades]
    pairs = severity._features(pa.array(texts))
    model = severity.fit(*pairs, grades.astype(float))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    score = np.bincount(pairs[0], model.weights[pairs[1]], len(grades))
    assert ((score[:, None] > model.thresholds).sum(axis=1) == grades).mean() > 0.95


def test_a_day_has_one_pseudonym_in_all_notations():
    # days made up for the test
    for day in (date(2001, 3, 4), date(1999, 12, 31), date(1985, 7, 4)):
        written = ["{0:%Y-%m-%d}", "{0:%Y/%m/%d}", "{0:%d.%m.%Y}", "{0.year}/{0.month}/{0.day}", "{0.day}/{0.month}/{0.year}"]
        found = {tuple(sorted(map(int, re.split("[-/.]", pseudonyms.pseudonymized(w.format(day), b"key")[0])))) for w in written}
        assert len(found) == 1 and tuple(sorted((day.year, day.month, day.day))) not in found


@pytest.mark.parametrize("number", ["020 7946 0958", "01 23 45 67 89", "030 123456", "0171/1234567"])
def test_national_phone_numbers(number):
    found, counts = pseudonyms.pseudonymized(f"call {number}.", b"key")
    assert counts["phone"] == 1 and number not in found
    assert re.sub(r"\d", "9", found) == re.sub(r"\d", "9", f"call {number}.") and found[5] == "0"
