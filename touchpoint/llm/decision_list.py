"""Quality rules learned as a decision list.

Sequential covering: a rule for bad documents grows by the threshold that gains most, until it holds
no good ones; then thresholds are pruned from its end as long as unseen documents are judged no
worse. What a rule covers is set aside, and the next one is learned from the rest. The list becomes
one conditional Spark expression, in which the first rule that applies decides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that reach the driver, by least hash of their row.
MOST_LABELLED = 50_000
MOST_RULES = 12
#: Thresholds that are tried for each measure: quantiles of the documents that the rule still covers.
CUTS = 32

#: What rules compare, from the counts of a text.
MEASURES = {
    "words": "double(n_words)",
    "characters per word": "word_chars / greatest(n_words, 1)",
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "repeated lines per word": "n_dup_lines / greatest(n_words, 1)",
    "share of repeated words": "n_repeat_words / greatest(n_words, 1)",
}


class Test(NamedTuple):
    """A document passes if its measure is at least `bound`, or below it if not `above`."""

    measure: str
    above: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.bound:g}"

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.bound if self.above else value < self.bound


Rule = tuple[Test, ...]


def _covers(rule: Rule, rows: np.ndarray) -> np.ndarray:
    covered = np.ones(len(rows), bool)
    for test in rule:
        covered &= (rows[:, list(MEASURES).index(test.measure)] >= test.bound) == test.above
    return covered


def _grown(rows: np.ndarray, bad: np.ndarray) -> Rule:
    rule: Rule = ()
    while bad.any() and not bad.all():
        before, best = np.log2(bad.mean()), (0.0, None, None)
        for column, measure in enumerate(MEASURES):
            for bound in np.unique(np.quantile(rows[:, column], np.linspace(0, 1, CUTS + 1), method="nearest")):
                high = rows[:, column] >= bound
                for above in (True, False):
                    inside = high == above
                    hits = (bad & inside).sum()
                    gain = hits * (np.log2(hits / inside.sum()) - before) if hits else 0
                    if gain > best[0] + 1e-9:
                        best = gain, Test(measure, above, float(bound)), inside
        if best[1] is None:
            break
        rule, rows, bad = (*rule, best[1]), rows[best[2]], bad[best[2]]
    return rule


def _worth(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> float:
    covered = _covers(rule, rows)
    return (bad[covered].sum() - (~bad[covered]).sum()) / max(1, covered.sum())


def learn_rules(rows: np.ndarray, bad: np.ndarray, seed: int = 1) -> list[Rule]:
    """Rules for the rows (a column for each of MEASURES) that are bad; none if all rows are alike.

    Two thirds of the rows grow a rule and the others prune it. Learning ends with a rule that is right
    less than three times in four.
    """
    rules: list[Rule] = []
    grows = np.random.default_rng(seed).random(len(rows)) < 2 / 3
    while bad.any() and len(rules) < MOST_RULES:
        rule = _grown(rows[grows], bad[grows])
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: _worth(r, rows[~grows], bad[~grows]), default=())
        if not rule or _worth(rule, rows, bad) < 0.5:
            break
        rules.append(rule)
        left = ~_covers(rule, rows)
        rows, bad, grows = rows[left], bad[left], grows[left]
    return rules


def learn_from(counted: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules from documents with their counts and `labels` (doc_id, quality: 0 is bad); rows with nulls teach nothing."""
    chosen = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    measured = counted.join(chosen, "doc_id").select("quality", *(F.expr(sql).alias(name) for name, sql in MEASURES.items()))
    table = measured.toPandas().sort_values([*MEASURES, "quality"])
    return learn_rules(table[list(MEASURES)].to_numpy(float), table["quality"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that applies, from 1; null for a document that passes all."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        applies = F.lit(True)
        for test in rule:
            applies &= test.column()
        found = F.when(applies, F.lit(number)).otherwise(found)
    return found
