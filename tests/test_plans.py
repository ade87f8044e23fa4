"""Plan shapes: no Python in the hot path, no nested-loop joins, pruned and pushed-down scans."""

import re

import pytest

from touchpoint.plans import analytics, attribution, delivery, messages, reports, stream_replay

BAD = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [attribution.attribution_backfill_per_checkout,
                                attribution.attribution_backfill_per_user, attribution.checkout_click_pairs,
                                analytics.scope_comparison_by_source, messages.attribution_from_messages,
                                messages.topic_decode_summary, stream_replay.attribution_stream_per_checkout,
                                stream_replay.stream_click_pairs, delivery.duplicate_delivery_report],
                         ids=lambda f: f.__name__)
def test_no_python_or_nested_loops(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    for bad in BAD:
        assert bad not in plan, bad


def test_attribution_ranks_in_a_bucketed_window(spark, small_dir):
    plan = _plan(attribution.attribution_backfill_per_checkout(spark, small_dir))
    assert "Window" in plan and "_ip_bucket" in plan
    assert "SortMergeJoin" not in plan      # ranking needs no pair join


def test_report_scan_reads_only_what_it_uses(spark, small_dir):
    plan = _plan(reports.checkouts_by_source(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["checkout_timestamp", "source"]
    assert "PushedFilters: [IsNotNull(checkout_timestamp), GreaterThanOrEqual(checkout_timestamp" in plan


def test_daily_increment_pushes_time_range_into_scans(spark, small_dir):
    plan = _plan(attribution.attribution_daily_increment(spark, small_dir))
    assert "GreaterThanOrEqual(checkout_timestamp" in plan and "LessThan(checkout_timestamp" in plan
    assert "GreaterThanOrEqual(click_timestamp" in plan and "LessThan(click_timestamp" in plan


def test_attribution_does_not_scan_the_shipping_address(spark, small_dir):
    plan = _plan(attribution.attribution_backfill_per_checkout(spark, small_dir))
    assert "shipping_address" not in plan
