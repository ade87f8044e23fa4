"""The interval operators against brute force on random small inputs, bucket edges included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from touchpoint.operators.interval import earliest_within, pairs_within

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)


def _random_rows(seed, span_s):
    rng = random.Random(seed)
    # Times cluster on bucket edges (multiples of the span) and exact span offsets.
    def t():
        edge = rng.randint(0, 6) * span_s
        jitter = rng.choice([0, 0, 0.001, -0.001, span_s, -span_s, rng.uniform(-span_s, span_s)])
        return BASE + dt.timedelta(seconds=edge + jitter)
    probes = [(f"p{i}", rng.choice(["a", "b", "c", None]), None if rng.random() < 0.05 else t())
              for i in range(60)]
    targets = [(f"t{rng.randint(0, 40)}", rng.choice(["a", "b", "c", None]), None if rng.random() < 0.05 else t(),
                rng.choice(["x", "y"])) for _ in range(80)]
    return probes, targets


def _brute_earliest(probes, targets, span):
    out = {}
    for pid, pk, pt in probes:
        best = None
        if pk is not None and pt is not None:
            for tid, tk, tt, tv in targets:
                if tk == pk and tt is not None and pt <= tt <= pt + span:
                    cand = (tt, tid, tv)
                    best = cand if best is None or cand < best else best
        out[pid] = best
    return out


WIDTHS = [None, "1000 milliseconds", "7 seconds"]


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("span_s,span", [(3600, "1 hour"), (15, "15 seconds")])
@pytest.mark.parametrize("bucket", WIDTHS)
def test_earliest_within_matches_brute_force(spark, seed, span_s, span, bucket):
    probes, targets = _random_rows(seed, span_s)
    pdf = spark.createDataFrame(probes, "pid string, k string, t timestamp")
    tdf = spark.createDataFrame(targets, "tid string, tk string, tt timestamp, tv string")
    got = earliest_within(pdf, tdf, probe_key="k", probe_time=F.col("t"), target_key="tk", target_time="tt",
                          span=span, target_fields=["tid", "tv"], match_col="m", bucket=bucket).collect()
    want = _brute_earliest(probes, targets, dt.timedelta(seconds=span_s))
    assert len(got) == len(probes)
    assert {r.pid: (tuple(r.m) if r.m else None) for r in got} == want


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("span_s,span", [(3600, "1 hour"), (15, "15 seconds")])
@pytest.mark.parametrize("bucket", WIDTHS)
def test_pairs_within_matches_brute_force(spark, seed, span_s, span, bucket):
    probes, targets = _random_rows(seed, span_s)
    pdf = spark.createDataFrame(probes, "pid string, k string, t timestamp")
    tdf = spark.createDataFrame(targets, "tid string, tk string, tt timestamp, tv string")
    got = sorted((r.pid, r.tid) for r in pairs_within(pdf, tdf, left_key="k", left_time="t", right_key="tk",
                                                      right_time="tt", span=span, bucket=bucket).collect())
    span_td = dt.timedelta(seconds=span_s)
    want = []
    for pid, pk, pt in probes:
        hits = [(pid, tid) for tid, tk, tt, _ in targets
                if pk is not None and pt is not None and tt is not None and tk == pk and tt <= pt <= tt + span_td]
        want.extend(hits or [(pid, None)])
    key = lambda x: (x[0], x[1] or "")
    assert sorted(got, key=key) == sorted(want, key=key)


def test_hot_key_is_split_across_time_buckets(spark):
    # One made-up key holds most rows; the as-of window partitions by (key, bucket).
    rows = [("hot", BASE + dt.timedelta(minutes=7 * i)) for i in range(400)]
    rows += [(f"k{i}", BASE + dt.timedelta(minutes=i)) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    probes = df.withColumn("pid", F.monotonically_increasing_id().cast("string"))
    out = earliest_within(probes, df.withColumnRenamed("k", "tk").withColumnRenamed("t", "tt"),
                          probe_key="k", probe_time=F.col("t"), target_key="tk", target_time="tt",
                          span="1 hour", target_fields=[], match_col="m")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_ip_bucket" in plan and "Window" in plan
    assert out.filter(F.col("m").isNull()).count() == 0
