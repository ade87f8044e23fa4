"""Write paths: keyed snapshots, day partitions, dimension refresh, decoding a stream."""

import pytest
from pyspark.sql import functions as F

from touchpoint.plans import attribution as A
from touchpoint.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_day_overwrite_touches_only_that_day(spark, sf_dir, tmp_path):
    path = str(tmp_path / "by_day")
    A.write_day(spark, sf_dir, path, "2024-03-14")
    A.write_day(spark, sf_dir, path, "2024-03-15")
    before = spark.read.parquet(path).filter("checkout_date = '2024-03-14'").count()
    A.write_day(spark, sf_dir, path, "2024-03-15")
    table = spark.read.parquet(path)
    assert table.filter("checkout_date = '2024-03-14'").count() == before
    assert table.filter("checkout_date = '2024-03-15'").count() == \
        A.attribution_daily_increment(spark, sf_dir, "2024-03-15").count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_increments_add_up_to_the_backfill(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    full = A.attribution_backfill_per_checkout(spark, small_dir)
    days = [r.d.isoformat() for r in full.select(F.to_date("checkout_timestamp").alias("d")).distinct()
            .filter("d IS NOT NULL").collect()]
    parts = full.filter("checkout_timestamp IS NULL")
    for d in days:
        parts = parts.unionByName(A.attribution_daily_increment(spark, small_dir, d))
    assert _same(parts, full)


def test_published_messages_land_per_topic(spark, small_dir, tmp_path):
    from touchpoint.plans.messages import event_message_publish
    from touchpoint.sinks.topics import publish_to_files
    publish_to_files(event_message_publish(spark, small_dir), str(tmp_path / "topics"))
    clicks = spark.read.text(str(tmp_path / "topics" / "topic=clicks"))
    assert clicks.count() == Tables(spark, small_dir).ad_clicks.count()


def _table(rows):
    return {r[0]: r[1] for r in rows.collect()}


def test_building_an_attribution_starts_no_job(spark, small_dir):
    spark.sparkContext.setJobGroup("building", "")
    plan = A.attribution_backfill_per_checkout(spark, small_dir)._jdf.queryExecution().toString()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not jobs and "BroadcastHashJoin" in plan
