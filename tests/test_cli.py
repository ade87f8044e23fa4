from touchpoint.__main__ import main
from touchpoint.jobs import catalogue


def test_catalogue_lists_jobs_of_spark_and_tables_dir():
    jobs = catalogue()
    assert len(jobs) >= 60
    assert {"attribution_backfill_per_checkout", "dashboard_snapshot", "late_event_drops"} <= set(jobs)


def test_cli_writes_a_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["top_categories", small_dir, out]) == 0
    assert spark.read.parquet(out).columns == ["category", "count"]
