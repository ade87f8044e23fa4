"""The continuous job on ordered deliveries, restarted from its checkpoint after each step.

Step  checkouts (id user time)          clicks (id user time)              the join emits
1     a1 u1 10:30:00; a2 u2 10:30:00    b1 u1 10:29:55                     (a1, b1)
2     a3 u1 10:00:00 (late)             b2 u1 10:29:50; b3 u1 10:10 (late) (a1, b2)
3     a4 u3 10:31:00                    b4 u4 10:31:00                     (a2, none)
4     a5 u3 13:00:00 (still pending)    b5 u4 13:00:00                     (a4, none)
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from golden import checkouts, clicks, products, users
from touchpoint.plans.attribution import attribute_checkouts
from touchpoint.plans.stream_replay import shared_watermarks
from touchpoint.schemas import AD_CLICKS, CHECKOUTS
from touchpoint.streaming.attribution import (STORED, attribution_table_rows, dropped_late_rows, live_table,
                                              start_attribution_stream)
from touchpoint.streaming.sources import file_event_stream

STEPS = [
    ([("a1", "u1", "10:30:00"), ("a2", "u2", "10:30:00")], [("b1", "u1", "10:29:55")]),
    ([("a3", "u1", "10:00:00")], [("b2", "u1", "10:29:50"), ("b3", "u1", "10:10:00")]),
    ([("a4", "u3", "10:31:00")], [("b4", "u4", "10:31:00")]),
    ([("a5", "u3", "13:00:00")], [("b5", "u4", "13:00:00")]),
]


def _run(spark, tmp_path, scope):
    land_co, land_cl = str(tmp_path / "checkouts"), str(tmp_path / "clicks")
    table_root, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    u = users(spark, [("u1", "M"), ("u2", "F"), ("u3", "F"), ("u4", "M")])
    p = products(spark, [("p1", "Books", "100.00", "0.10")])
    seen, dropped = [], []
    for step, (cos, cls) in enumerate(STEPS):
        checkouts(spark, [(i, usr, "p1", 1, "1.00", "0.10", "None", t + ".000", None) for i, usr, t in cos]) \
            .coalesce(1).write.mode("append").parquet(land_co)
        clicks(spark, [(i, usr, "Google", t + ".000", None) for i, usr, t in cls]) \
            .coalesce(1).write.mode("append").parquet(land_cl)
        q = start_attribution_stream(file_event_stream(spark, land_co, CHECKOUTS),
                                     file_event_stream(spark, land_cl, AD_CLICKS), u, p,
                                     table_root, ckpt, scope=scope, available_now=True,
                                     query_name=f"attribution_{scope}_step{step}")
        q.awaitTermination(120)
        assert q.exception() is None
        dropped.append(dropped_late_rows(q))
        rows = {r.checkout_id: r.click_id for r in live_table(spark, table_root, scope).read(STORED).collect()}
        seen.append(rows)
    return seen, dropped, attribution_table_rows(table_root, spark, scope)


@pytest.mark.parametrize("scope", ["checkout", "user"])
def test_ordered_delivery(spark, tmp_path, scope):
    seen, dropped, final = _run(spark, tmp_path, scope)
    assert dropped[0] == 0 and dropped[1] == 2    # a3 and b3 arrive behind the watermark
    assert seen[0] == {"a1": "b1"}
    assert seen[1] == {"a1": "b2"}              # an earlier click arriving later wins
    if scope == "checkout":
        assert seen[2] == {"a1": "b2", "a2": None}
        assert seen[3] == {"a1": "b2", "a2": None, "a4": None}
    else:
        assert seen[3] == {"a1": "b2", "a2": None}   # one clickless row survives
    assert "a3" not in seen[-1] and "a5" not in seen[-1]
    assert final.columns[0] == "checkout_id" and len(final.columns) == 14


def _passing_sparks_filter(checkouts_, clicks_):
    """Rows that Spark's stateful operators let pass: above the watermark of the batch before theirs."""
    marks = shared_watermarks(clicks_, checkouts_)
    before = marks.select("batch_hour", F.lag("watermark").over(Window.orderBy("batch_hour")).alias("passed"))

    def passing(df, time):
        rows = df.filter(F.col(time).isNotNull()).withColumn("batch_hour", F.date_trunc("hour", "ingested_at")).join(before, "batch_hour")
        return rows.filter(F.col("passed").isNull() | (F.col(time) > F.col("passed"))).select(*df.columns)

    return passing(checkouts_, "checkout_timestamp"), passing(clicks_, "click_timestamp")


@pytest.mark.parametrize("scope", ["checkout", "user"])
def test_hourly_delivery_equals_the_replay(spark, sf_dir, tmp_path, scope):
    """The real job, fed one ingestion hour per micro-batch, ends where the batch attribution of the rows it accepts does."""
    import datetime as dt

    from touchpoint.sources.tables import Tables

    t = Tables(spark, sf_dir)
    start = dt.datetime(2024, 3, 2)
    hours = 18
    # A slice of the landed events, by ingestion time, delivered hour by hour.
    sliced = {name: df.filter((F.col("ingested_at") >= F.lit(start))
                              & (F.col("ingested_at") < F.lit(start + dt.timedelta(hours=hours))))
              for name, df in (("clicks", t.ad_clicks), ("checkouts", t.checkouts))}
    for h in range(hours):
        lo, hi = start + dt.timedelta(hours=h), start + dt.timedelta(hours=h + 1)
        for name, df in sliced.items():
            (df.filter((F.col("ingested_at") >= F.lit(lo)) & (F.col("ingested_at") < F.lit(hi)))
             .coalesce(1).write.parquet(str(tmp_path / name / f"h={h:03d}")))
    # End of input: one far-future event per stream (unknown user) moves both watermarks past everything.
    far = dt.datetime(2030, 1, 1)
    spark.createDataFrame([("end", "nobody", None, None, None, far, far)], AD_CLICKS) \
        .coalesce(1).write.parquet(str(tmp_path / "clicks" / f"h={hours:03d}"))
    spark.createDataFrame([("end", "nobody", None, None, None, None, None, None, None, None, far, far)], CHECKOUTS) \
        .coalesce(1).write.parquet(str(tmp_path / "checkouts" / f"h={hours:03d}"))
    spark.createDataFrame([("end2", "nobody", None, None, None, far + dt.timedelta(days=1),
                            far + dt.timedelta(days=1))], AD_CLICKS) \
        .coalesce(1).write.parquet(str(tmp_path / "clicks" / f"h={hours + 1:03d}"))
    spark.createDataFrame([("end2", "nobody", None, None, None, None, None, None, None, None,
                            far + dt.timedelta(days=1), far + dt.timedelta(days=1))], CHECKOUTS) \
        .coalesce(1).write.parquet(str(tmp_path / "checkouts" / f"h={hours + 1:03d}"))

    q = start_attribution_stream(
        file_event_stream(spark, str(tmp_path / "checkouts" / "*"), CHECKOUTS, max_files_per_trigger=1),
        file_event_stream(spark, str(tmp_path / "clicks" / "*"), AD_CLICKS, max_files_per_trigger=1),
        t.users, t.products, str(tmp_path / "table"), str(tmp_path / "ckpt"), scope=scope,
        available_now=True, query_name=f"hourly_{scope}")
    q.awaitTermination(600)
    assert q.exception() is None
    got = attribution_table_rows(str(tmp_path / "table"), spark, scope)
    want = attribute_checkouts(*_passing_sparks_filter(sliced["checkouts"], sliced["clicks"]), t.users, t.products, scope)
    from touchpoint.plans.reports import published
    want = published(want)
    assert got.count() > (100 if scope == "checkout" else 30)
    cols = ["checkout_id", "source", "checkout_timestamp", "click_timestamp", "total_amount"]
    extra = [tuple(r) for r in got.exceptAll(want).select(*cols).collect()]
    missing = [tuple(r) for r in want.exceptAll(got).select(*cols).collect()]
    assert not extra and not missing, f"extra={extra} missing={missing}"
