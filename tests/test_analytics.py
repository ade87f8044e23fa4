import math

import pytest
from pyspark.sql import functions as F
from touchpoint.plans import analytics as N
from touchpoint.plans import attribution as A

QUERIES = ["source_daily_revenue", "category_daily_profit", "revenue_profit_hourly",
           "unattributed_share_daily", "click_to_checkout_delay", "source_click_conversion", "source_hourly_conversion",
           "top_products_by_revenue", "user_first_source", "payment_failure_rate_by_method",
           "scope_comparison_by_source", "lookback_comparison_by_source",
           "acquisition_cohort_value", "multi_touch_attribution"]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_distinct_clickers_within_five_percent(spark, duck, duck_odd, request, tables):
    d = request.getfixturevalue(tables)
    con = duck if tables == "sf_dir" else duck_odd
    exact = dict(con.execute("SELECT source, count(DISTINCT user_id) FROM ad_clicks GROUP BY source").fetchall())
    got = {r.source: r.distinct_users for r in N.approx_distinct_clickers_by_source(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v == 0:
            assert got[k] == 0
        else:
            assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_amount_quantiles_within_one_percent_rank(spark, sf_dir):
    rows = A.attribution_backfill_per_checkout(spark, sf_dir).filter(F.col("total_amount").isNotNull())
    values = {}
    for r in rows.select("category", "total_amount").collect():
        values.setdefault(r.category, []).append(float(r.total_amount))
    got = N.approx_amount_quantiles_by_category(spark, sf_dir).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[r.category])
        n = len(vals)
        assert r.n == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.category, q, v)
            assert min(abs(k - exact_rank) for k in ranks) <= tol


def test_credit_of_a_click_delivered_with_two_times(spark):
    """Clicks at 10:00 and 10:30; the second came again with the time 09:45, which reaches a checkout at 10:40 too."""
    from golden import checkouts, clicks
    from touchpoint.operators.touches import touch_events
    seen = clicks(spark, [("c1", "u1", "Google", "10:00:00.000", None), ("c2", "u1", "Tiktok", "10:30:00.000", None),
                          ("c2", "u1", "Gmail", "09:45:00.000", None)])
    made = checkouts(spark, [(i, "u1", "p1", 1, "1.00", "0.10", "None", t, None) for i, t in
                             (("o1", "10:40:00.000"), ("o2", "10:50:00.000"), ("o3", "11:00:00.000"), ("o4", "11:30:00.001"))])
    rows = touch_events(made.select("checkout_id", "user_id", "checkout_timestamp"), seen, "1 hour").filter("checkout_id IS NOT NULL")
    found = {r.checkout_id: (r.touches, r.first_touch and r.first_touch.source, r.last_touch and r.last_touch.source) for r in rows.collect()}
    assert found == {"o1": (2, "Gmail", "Google"), "o2": (2, "Google", "Tiktok"), "o3": (2, "Google", "Tiktok"), "o4": (0, None, None)}


def test_credit_is_shared_without_pairs(spark, small_dir):
    from touchpoint.plans.attribution import candidate_click_histogram
    for query in (N.multi_touch_attribution, candidate_click_histogram):
        plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join") == 2      # users and products
    sums = N.multi_touch_attribution(spark, small_dir).agg(*(F.sum(c).cast("double") for c in (
        "first_checkouts", "last_checkouts", "linear_checkouts", "first_revenue", "last_revenue", "linear_revenue"))).first()
    assert sums[0] == sums[1] == pytest.approx(sums[2]) and sums[3] == sums[4] == pytest.approx(sums[5])
