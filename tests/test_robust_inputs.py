"""Inputs that the sample studies lack: part files, tabs, odd names, clock changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators.approx import approx_coverage
from pulsegrid.operators.daily import hour_bucket

HEADER = "timezone,unixTimestampInMs,isoDate,deviceType,bbi"


def test_local_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    hours = [dt.datetime(2024, 3, 10, h, 30) for h in range(24)]
    try:
        for session in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session)
            rows = spark.createDataFrame([(str(h),) for h in hours], "t string").select(F.expr("cast(t AS timestamp_ntz)").alias("ts_local"))
            got = rows.select(hour_bucket("local").cast("string")).collect()
            assert sorted(r[0] for r in got) == [f"2024-03-10 {h:02}:00:00" for h in range(24)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_coverage_estimates_of_small_groups_are_exact(spark):
    rows = spark.range(12 * 3000).select(
        (F.col("id") % 3000).cast("string").alias("participant_id"), F.lit("t").alias("data_type"),
        (F.col("id") * 86_400_000).alias("unixTimestampInMs"))
    got = approx_coverage(rows)
    assert got.where("n_unique_ts_approx <> 12 OR n_days_utc_approx <> 12").count() == 0


def test_ingest_stores_rows_and_audit(spark, data_dir, tmp_path):
    from pulsegrid.plans import exports
    from pulsegrid.sources.tables import export_files

    root = f"{data_dir}/sf0.001"
    raw = exports.export_ingest(spark, root, str(tmp_path / "out"))
    want = exports.ingest_exports(export_files(spark, root))
    assert raw.columns == want.columns and raw.count() == want.count() and raw.exceptAll(want).isEmpty()
    audit = spark.read.parquet(str(tmp_path / "out" / "dedupe_audit")).first()
    assert audit.n_rows_after == raw.count() and audit.n_removed == audit.n_rows_before - audit.n_rows_after
