"""Streams that run for real: processing-time stamps, report refresh, checkout dedup."""

from pyspark.sql import functions as F

from golden import checkouts
from touchpoint.plans import live
from touchpoint.schemas import CHECKOUTS
from touchpoint.sources.tables import Tables
from touchpoint.streaming.lookup import dedup_checkouts, start_to_files
from touchpoint.streaming.sources import file_event_stream


def test_processing_time_stamps_every_row(spark, small_dir):
    out = live.processing_time_lookup(spark, small_dir)
    src = Tables(spark, small_dir).checkouts
    assert out.count() == src.count()
    assert out.filter(F.col("processing_timestamp").isNull()).count() == 0
    assert out.drop("processing_timestamp").exceptAll(src).count() == 0


def test_refresh_ticks_every_five_seconds(spark, sf_dir):
    out = live.report_refresh_stream(spark, sf_dir, refreshes=2)
    instants = sorted(r.as_of for r in out.select("as_of").distinct().collect())
    assert len(instants) == 2 and (instants[1] - instants[0]).total_seconds() == 5
    assert set(r.report for r in out.select("report").distinct().collect()) >= {"source", "gender", "gender_share"}


def test_stream_dedup_never_repeats_an_id_across_restarts(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Checkout events made up for the test: copies within a step and redeliveries across steps.
    steps = [
        [("k1", "u1", "p1", 1, "1.00", "0.10", "None", "10:00:00.000", None),
         ("k1", "u1", "p1", 1, "1.00", "0.10", "None", "10:00:00.000", None),
         ("k2", "u1", "p1", 1, "1.00", "0.10", "None", "10:00:05.000", None)],
        [("k1", "u1", "p1", 1, "1.00", "0.10", "None", "10:00:00.000", None),
         ("k3", "u2", "p1", 1, "1.00", "0.10", "None", "10:30:00.000", None)],
        [("k3", "u2", "p1", 1, "1.00", "0.10", "None", "10:30:00.000", None)],
    ]
    for step in steps:
        checkouts(spark, step).coalesce(1).write.mode("append").parquet(land)
        q = start_to_files(dedup_checkouts(file_event_stream(spark, land, CHECKOUTS)), out, ckpt,
                           "checkout_dedup", available_now=True)
        q.awaitTermination(120)
    ids = [r.checkout_id for r in spark.read.parquet(out).collect()]
    assert sorted(ids) == ["k1", "k2", "k3"]


def test_catalogue_change_reaches_only_later_batches(spark, tmp_path):
    import datetime as dt

    from golden import products, users
    from touchpoint.schemas import PRODUCT_UPDATES
    from touchpoint.streaming.live_enrich import start_live_enrichment

    land, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    upd_path = str(tmp_path / "updates")
    # A one-product catalogue and one buyer, made up for the test.
    users(spark, [("u1", "M")]).write.parquet(str(tmp_path / "users"))
    products(spark, [("p1", "Books", "100.00", "0.10")]).write.parquet(str(tmp_path / "products"))
    spark.createDataFrame([], PRODUCT_UPDATES).write.parquet(upd_path)

    checkouts(spark, [("k1", "u1", "p1", 1, "1.00", "0.50", "None", "10:00:00.000", None)]) \
        .coalesce(1).write.mode("append").parquet(land)
    q = start_live_enrichment(
        file_event_stream(spark, land, CHECKOUTS),
        lambda: spark.read.parquet(str(tmp_path / "users")),
        lambda: spark.read.parquet(str(tmp_path / "products")),
        lambda: spark.read.schema(PRODUCT_UPDATES).parquet(upd_path),
        out, ckpt, every="1 second")
    q.processAllAvailable()
    # A price change lands while the same query keeps running.
    spark.createDataFrame([("p1", dt.datetime(2024, 1, 1, 10, 30), 200, None, None)],
                          "product_id string, updated_at timestamp, price int, commission_rate int, category string") \
        .selectExpr("product_id", "updated_at", "cast(price as decimal(6,2)) price",
                    "cast(commission_rate as decimal(6,2)) commission_rate", "category") \
        .write.mode("append").parquet(upd_path)
    checkouts(spark, [("k2", "u1", "p1", 1, "1.00", "0.50", "None", "11:00:00.000", None)]) \
        .coalesce(1).write.mode("append").parquet(land)
    q.processAllAvailable()
    q.stop()
    prices = {r.checkout_id: float(r.price) for r in spark.read.parquet(out).collect()}
    assert prices == {"k1": 100.0, "k2": 200.0}
