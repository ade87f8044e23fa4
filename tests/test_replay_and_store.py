import pytest
from pyspark.sql import functions as F
from touchpoint.plans import store as S
from touchpoint.plans import stream_replay as R

QUERIES = [(R, "late_event_drops"), (R, "stream_late_events"), (R, "stream_click_pairs"), (R, "attribution_stream_per_checkout"),
           (R, "stream_checkout_dedup"), (S, "attribution_upsert"), (S, "attribution_merge_summary")]


def test_stream_per_user_is_backfill_over_accepted_rows(spark, sf_dir):
    from touchpoint.plans.attribution import attribute_checkouts
    from touchpoint.sources.tables import Tables
    t = Tables(spark, sf_dir)
    clicks, checkouts = R.replayed_streams(t)
    ok = lambda df: df.filter(~F.col("late") & ~F.col("null_time")).drop("late", "null_time")
    want = attribute_checkouts(ok(checkouts), ok(clicks), t.users, t.products, "user")
    got = R.attribution_stream_per_user(spark, sf_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_twice_changes_nothing(spark, sf_dir):
    from touchpoint.plans.attribution import attributed_per_checkout
    from touchpoint.sources.tables import Tables
    t = Tables(spark, sf_dir)
    fresh = attributed_per_checkout(t)
    once = S.merge_attribution(t.attribution_store, fresh)
    twice = S.merge_attribution(once, fresh)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_correction_turns_the_live_table_into_the_backfill(spark, request, tables):
    from touchpoint.plans.attribution import attribution_backfill_per_checkout
    folder = request.getfixturevalue(tables)
    live, full = R.attribution_stream_per_checkout(spark, folder), attribution_backfill_per_checkout(spark, folder)
    correction = R.attribution_late_correction(spark, folder).cache()
    changed = {r.change for r in correction.select("change").distinct().collect()}
    assert changed == {"missing", "changed"}
    fixed = correction.drop("change")
    merged = live.join(fixed, "checkout_id", "left_anti").unionByName(fixed)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    assert fixed.intersect(live).count() == 0
