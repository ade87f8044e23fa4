"""Late events as an output of the live job, and the nightly correction that uses them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchpoint.plans import stream_replay
from touchpoint.plans.attribution import attribution_backfill_per_checkout
from touchpoint.plans.reports import published
from touchpoint.schemas import AD_CLICKS, CHECKOUTS
from touchpoint.sources.tables import Tables
from touchpoint.streaming.attribution import attribution_table_rows, correct_live_table
from touchpoint.streaming.late_events import accepted_events, late_events, start_late_split
from touchpoint.streaming.sources import file_event_stream


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_accepted_and_late_events_are_the_input(spark, sf_dir, tmp_path):
    """Hours of arrivals, one a batch, with a stop in between, give the late events that the replay finds."""
    t, start, hours = Tables(spark, sf_dir), dt.datetime(2024, 3, 2), 8
    landed = {}
    for name, df in (("clicks", t.ad_clicks), ("checkouts", t.checkouts)):
        within = df.filter((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(start + dt.timedelta(hours=hours))))
        landed[name] = within.withColumn("h", F.hour("ingested_at")).cache()
    root, ckpt = str(tmp_path / "split"), str(tmp_path / "ckpt")
    for run in (range(3), range(3, hours)):
        for hour in run:
            for name, df in landed.items():
                df.filter(F.col("h") == hour).drop("h").coalesce(1).write.parquet(str(tmp_path / name / f"h={hour}"))
        q = start_late_split(file_event_stream(spark, str(tmp_path / "clicks" / "*"), AD_CLICKS, max_files_per_trigger=1),
                             file_event_stream(spark, str(tmp_path / "checkouts" / "*"), CHECKOUTS, max_files_per_trigger=1),
                             root, ckpt, available_now=True)
        q.awaitTermination(300)
        assert q.exception() is None
    for name, df in landed.items():
        columns = df.drop("h").columns
        assert _same(spark.read.parquet(f"{root}/{name}").select(*columns), df.select(*columns))
        assert accepted_events(spark, root, name).columns == columns
    for name in landed:
        landed[name].drop("h").write.parquet(str(tmp_path / "tables" / ("ad_clicks.parquet" if name == "clicks" else "checkouts.parquet")))
    want = stream_replay.stream_late_events(spark, str(tmp_path / "tables"))
    found = late_events(spark, root)
    assert not found.isEmpty() and _same(found, want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_correction_of_the_live_table(spark, request, folder, tmp_path):
    t, root = Tables(spark, request.getfixturevalue(folder)), str(tmp_path / "live")
    clicks, checkouts = stream_replay.replayed_streams(t)
    accepted = [df.filter("NOT late AND NOT null_time") for df in (checkouts, clicks)]
    correct_live_table(root, *accepted, t.users, t.products)
    assert _same(attribution_table_rows(root, spark), published(stream_replay.attribution_stream_per_checkout(spark, t.dir)))
    clicks, checkouts = stream_replay.touched_by_late_events(clicks, checkouts)
    version = correct_live_table(root, checkouts, clicks, t.users, t.products)
    assert _same(attribution_table_rows(root, spark), published(attribution_backfill_per_checkout(spark, t.dir)))
    assert correct_live_table(root, t.checkouts, t.ad_clicks, t.users, t.products) == version
