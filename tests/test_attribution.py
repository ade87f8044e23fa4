import pytest
from pyspark.sql import functions as F

from compare import assert_same
from touchpoint.plans import attribution as A
from touchpoint.plans.sqlref import reference_sql

QUERIES = ["attribution_backfill_per_checkout", "attribution_backfill_per_user",
           "first_click_15s_per_checkout", "checkout_click_pairs", "candidate_click_histogram",
           "attribution_daily_increment"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference(spark, sf_dir, duck, name):
    assert_same(getattr(A, name)(spark, sf_dir), duck, reference_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(A, name)(spark, odd_dir), duck_odd, reference_sql(name))


def test_one_row_per_checkout(spark, sf_dir):
    df = A.attribution_backfill_per_checkout(spark, sf_dir)
    assert df.count() == df.select("checkout_id").distinct().count()


def test_short_lookback_credits_same_or_later_click(spark, sf_dir):
    hour = A.attribution_backfill_per_checkout(spark, sf_dir).select(
        "checkout_id", F.col("click_timestamp").alias("h"))
    short = A.first_click_15s_per_checkout(spark, sf_dir).filter(F.col("click_timestamp").isNotNull())
    joined = short.join(hour, "checkout_id")
    assert joined.filter(F.col("click_timestamp") < F.col("h")).count() == 0


@pytest.mark.parametrize("scope", ["checkout", "user"])
def test_narrow_buckets_do_not_change_the_result(spark, sf_dir, scope):
    from touchpoint.sources.tables import Tables
    t = Tables(spark, sf_dir)
    wide = A.attribute_checkouts(t.checkouts, t.ad_clicks, t.users, t.products, scope)
    narrow = A.attribute_checkouts(t.checkouts, t.ad_clicks, t.users, t.products, scope, bucket="10 minutes")
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0
