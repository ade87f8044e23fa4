import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from compare import assert_same
from golden import ts
from touchpoint.plans import behaviour
from touchpoint.plans.sqlref import reference_sql
from touchpoint.sources.tables import Tables

QUERIES = ["shopping_sessions", "failed_payment_recovery", "trailing_hour_peaks"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference(spark, sf_dir, duck, name):
    assert_same(getattr(behaviour, name)(spark, sf_dir), duck, reference_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(behaviour, name)(spark, odd_dir), duck_odd, reference_sql(name))


def test_visit_ends_after_more_than_the_pause(spark):
    events = [("u1", ts("10:00:00"), ("c1", "Google")), ("u1", ts("11:00:00"), None), ("u1", ts("12:00:00.001"), ("c2", None)), ("u2", ts("12:00:00"), None)]
    found = behaviour.sessions(spark.createDataFrame(events, "user_id string, time timestamp, click struct<click_id: string, source: string>"))
    hour = dt.timedelta(hours=1)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("u1", ts("10:00:00"), ts("10:00:00") + hour, 1, 1, "Google"), ("u1", ts("12:00:00.001"), ts("12:00:00.001"), 1, 0, None),
        ("u2", ts("12:00:00"), ts("12:00:00"), 0, 1, None)]


def _removal_effects(events):
    """Visits walked event by event, and the chain solved again without each source by repeated steps."""
    moves = Counter()
    for _, mine in groupby(sorted(events, key=lambda e: (e[0], e[1], e[2] is None, e[2] or ())), key=lambda e: e[0]):
        at, last = "start", None
        for _, time, click in mine:
            if last and time - last > dt.timedelta(hours=1):
                if at != "start":
                    moves[at, "none"] += 1
                at = "start"
            if click:
                moves[at, (click[1],)] += 1
                at = (click[1],)
            elif at != "start":
                moves[at, "purchase"] += 1
                at = "start"
            last = time
        if at != "start":
            moves[at, "none"] += 1
    left = defaultdict(int)
    for (origin, _), n in moves.items():
        left[origin] += n

    def chance(without=None):
        reach, bought = {"start": 1.0}, 0.0
        while sum(reach.values()) > 1e-13:
            after = defaultdict(float)
            for (origin, target), n in moves.items():
                share = reach.get(origin, 0) * n / left[origin]
                if target == "purchase":
                    bought += share
                elif target not in ("none", without):
                    after[target] += share
            reach = after
        return bought

    purchases = sum(n for (_, target), n in moves.items() if target == "purchase")
    sources = [s for s in left if s != "start"]
    if not purchases:
        return {s[0]: (left[s], None, None) for s in sources}
    effect = {s: 1 - chance(s) / chance() for s in sources}
    return {s[0]: (left[s], effect[s], purchases * effect[s] / sum(effect.values())) for s in sources}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_removal_effects_equal_chains_without_each_source(spark, request, folder):
    tables = request.getfixturevalue(folder)
    events = [(e.user_id, e.time, tuple(e.click) if e.click else None) for e in behaviour.visit_events(Tables(spark, tables)).collect()]
    want = _removal_effects(events)
    found = {r.source: tuple(r)[1:] for r in behaviour.source_removal_effect(spark, tables).collect()}
    assert found.keys() == want.keys()
    for source, (clicks, effect, credited) in want.items():
        assert found[source] == (clicks, pytest.approx(effect, abs=2e-6), pytest.approx(credited, abs=2e-6))
