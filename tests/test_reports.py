import pytest
from touchpoint.plans import reports as R

QUERIES = ["attribution_table_read", "last_hour_attributions", "checkouts_by_source",
           "checkouts_by_category", "top_categories", "checkouts_by_gender", "gender_share",
           "failures_by_reason", "failed_payment_rows", "revenue_profit_series", "dashboard_snapshot",
           "source_gender_breakdown", "failures_by_source"]


def test_gender_share_sums_to_100(spark, sf_dir):
    rows = R.gender_share(spark, sf_dir).collect()
    assert abs(sum(r.percent or 0 for r in rows) - 100.0) < 1e-9


def test_view_registered_for_sql(spark, sf_dir):
    R.attribution_table_read(spark, sf_dir)
    n = spark.sql("SELECT count(*) AS n FROM checkout_attribution").first().n
    assert n == R.attribution_table_read(spark, sf_dir).count()


def test_window_filter_reaches_scan(spark, sf_dir):
    plan = R.last_hour_attributions(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "checkout_timestamp" in plan
