"""Changes of the result table as events arrive: the batch account, its laws, and the live job."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import golden
from compare import assert_same
from conftest import duck_for
from touchpoint.plans.attribution import attribution_backfill_per_checkout
from touchpoint.plans.change_log import attribution_change_log, attribution_changes
from touchpoint.plans.sqlref import reference_sql
from touchpoint.schemas import ATTRIBUTION_COLUMNS


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_and_builds_up_the_backfill(spark, request, folder):
    tables = request.getfixturevalue(folder)
    log = attribution_change_log(spark, tables).cache()
    assert_same(log, duck_for(tables), reference_sql("attribution_change_log"))
    last = log.withColumn("n", F.row_number().over(Window.partitionBy("checkout_id").orderBy(F.desc("arrival_hour")))).filter("n = 1")
    assert _same(last.select(*ATTRIBUTION_COLUMNS), attribution_backfill_per_checkout(spark, tables))
    inserts = log.filter("change = 'insert'")
    assert inserts.count() == inserts.select("checkout_id").distinct().count() == last.count()


def test_versions_of_a_checkout(spark):
    """Clicks of one hour count once, a null stays null, and an earlier click without news changes nothing."""
    at = golden.ts
    clicks = golden.clicks(spark, [
        ("c9", "u1", "Google", "10:20:00", None), ("c8", "u1", "Gmail", "10:10:00", None), ("c7", "u1", "Tiktok", "10:00:00", at("11:30:00")),
        ("c7", "u1", "Tiktok", "10:00:00", at("11:40:00")), ("c1", "u1", "Tiktok", "10:00:00", at("12:10:00")),
        ("c5", "u1", "Yahoo", "10:05:00", at("13:10:00")), ("c2", "u2", None, "10:30:00", at("12:05:00"))])
    bought = ("o1", "u1", "p1", 2, "5.00", "0.25", None, "10:30:00", None)
    checkouts = golden.checkouts(spark, [bought, bought, ("o2", "u2", "p1", 1, "5.00", "0.10", "None", "10:40:00", None),
                                         ("o3", None, "p1", 1, "5.00", "0.10", "None", "10:40:00", None)])
    log = attribution_changes(checkouts, clicks, golden.users(spark, [("u1", "M"), ("u2", None)]),
                              golden.products(spark, [("p1", "Books", "100.00", "0.10")])).collect()
    assert sorted((r.checkout_id, r.arrival_hour, r.change, r.source, r.click_timestamp) for r in log) == [
        ("o1", at("10:00:00"), "insert", "Gmail", at("10:10:00")), ("o1", at("11:00:00"), "replace", "Tiktok", at("10:00:00")),
        ("o2", at("10:00:00"), "insert", None, None), ("o2", at("12:00:00"), "replace", None, at("10:30:00"))]
    assert {(r.checkout_id, r.quantity, str(r.total_amount), r.payment_description, r.gender) for r in log} == {
        ("o1", 2, "50.00", None, "M"), ("o2", 1, "10.00", "None", None)}


def test_versions_are_dealt_by_checkout_once(spark, small_dir):
    plan = attribution_change_log(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(checkout_id") == 1
