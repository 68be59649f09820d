"""Plans that have to stay distributed whatever the size of a study."""

from pyspark.sql import functions as F

from pulsegrid.functions.columns import MEASURE_COLUMNS
from pulsegrid.operators import dedupe
from pulsegrid.operators import sleep as W
from pulsegrid.operators.dedupe import first_in_read_order, kept_by_minute, kept_samples, sample_agreement
from pulsegrid.operators.quality import qc_coverage
from pulsegrid.operators.release import study_starts

MINUTE_SAMPLE = ("participant_id string, batch_folder string, data_type string, source_file string, line_no int, unixTimestampInMs long, "
                 "steps double")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_minute_grid_is_not_broadcast(spark):
    signals = spark.range(3).select(
        F.lit("p").alias("participant_id"), (F.col("id") * 86_400_000).alias("minute_ms"), F.lit(True).alias("wear_raw"),
        F.when(F.col("id") == 1, "Asia/Tokyo").alias("zone"))
    grid = W.densify_minutes(signals)
    assert "BroadcastExchange" not in plan(grid.filter("zone IS NOT NULL"))
    last = W.carry_zone(grid).groupBy("chunk").agg(F.max_by("zone", "minute_ms").alias("zone"))
    assert {r["chunk"]: r["zone"] for r in last.collect()} == {0: None, 1: "Asia/Tokyo", 2: "Asia/Tokyo"}


def test_samples_are_sorted_only_after_they_are_dealt_out(spark):
    rows = spark.range(4).select((F.col("id") % 2).alias("k"), F.col("id").alias("line"))
    kept = first_in_read_order(rows, ["k"], ["line"])
    below = plan(kept).split("Exchange hashpartitioning")
    assert len(below) == 2 and "Sort" not in below[1]
    assert sorted(r["line"] for r in kept.collect()) == [0, 1]


def test_minute_labels_are_not_broadcast(spark, tmp_path):
    minute = spark.range(3).select(F.lit("p").alias("participant_id"), (F.col("id") * 60_000).alias("minute_ms"),
                                   *(F.lit("sleep").alias(c) for c in W.LABEL_COLUMNS))
    minute.write.parquet(f"{tmp_path}/states")
    samples = spark.range(4).select(F.lit("p").alias("participant_id"), (F.col("id") * 60_000 + 5).alias("unixTimestampInMs"))
    labeled = W.label_observations(samples, spark.read.parquet(f"{tmp_path}/states"))
    assert "BroadcastExchange" not in plan(labeled.filter("state = 'sleep'"))
    assert sorted((r["unixTimestampInMs"], r["state"]) for r in labeled.collect()) == [
        (5, "sleep"), (60_005, "sleep"), (120_005, "sleep"), (180_005, None)]


def test_copies_are_compared_only_after_they_are_dealt_out(spark):
    rows = spark.range(4).select(*((F.col("id") % 1).cast("string").alias(c) for c in ("participant_id", "data_type")), (F.col("id") % 2).alias("unixTimestampInMs"),
                                 *(F.col("id").cast("double").alias(c) for c in MEASURE_COLUMNS))
    agreement = sample_agreement(rows)
    below = plan(agreement).split("Exchange hashpartitioning")
    assert len(below) == 2 and "Aggregate" not in below[1]
    assert [(r["n"], r["differ"]) for r in agreement.collect()] == [(2, True), (2, True)]


def test_study_starts_sort_no_samples(spark):
    kept = spark.range(4).select(F.lit("p").alias("participant_id"), F.lit("t").alias("data_type"), (F.col("id") * 1000).alias("unixTimestampInMs"),
                                 F.when(F.col("id") > 1, "Asia/Tokyo").alias("timezone"))
    starts = study_starts(spark, kept)
    assert "Sort" not in plan(starts).split("Exchange hashpartitioning")[-1]
    assert [tuple(r) for r in starts.collect()] == [("p", 0, 9 * 3_600_000)]


def test_kept_samples_stay_in_all_partitions(spark):
    rows = spark.range(64).select((F.col("id") % 32).alias("k"), F.col("id").alias("line"))
    kept = first_in_read_order(rows, ["k"], ["line"])
    assert kept.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(r["line"] for r in kept.collect()) == list(range(32))


def test_samples_reach_their_minutes_in_one_shuffle(spark):
    samples = spark.createDataFrame([("p", "b", "t", "f", 1, 5, 700.0), ("p", "c", "t", "f", 1, 5, 800.0), ("p", "c", "t", "f", 2, 60_000, 0.0),
                                     ("p", "c", "t", "f", 3, None, 0.0)], MINUTE_SAMPLE)
    signals = W.minute_signals(kept_by_minute(samples.withColumns({
        "bbi": F.col("steps"), "beatsPerMinute": F.lit(None).cast("double"), "zeroCrossingCount": F.lit(0.0)})))
    assert plan(signals).count("Exchange") == 1
    assert sorted((r["minute_ms"], r["wear_raw"], r["steps"]) for r in signals.collect()) == [(0, True, 700.0), (60_000, False, 0.0)]


def numbered_samples(spark, n):
    values = {"unixTimestampInMs": F.col("id") * 1000, "line_no": F.col("id")}
    return spark.range(n).select(*(values.get(name, F.col("id") % 1).cast(kind).alias(name)
                                   for name, kind in (x.split() for x in MINUTE_SAMPLE.split(", "))))


def test_larger_studies_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 10, raising=False)
    kept = kept_samples(numbered_samples(spark, 995))
    assert kept.rdd.getNumPartitions() == 100 and kept.count() == 995


def test_larger_studies_get_more_partitions_by_minute(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 10, raising=False)
    kept = kept_by_minute(numbered_samples(spark, 995))
    assert kept.rdd.getNumPartitions() == 100 and kept.count() == 995


def test_coverage_shuffles_samples_once(spark):
    kept = kept_samples(numbered_samples(spark, 5)).withColumns({c: F.lit(None).cast("date") for c in ("date_utc", "date_local")})
    coverage = qc_coverage(kept)
    shuffles = [x for x in plan(coverage).splitlines() if "Exchange hashpartitioning" in x]
    assert sum("unixTimestampInMs" in x for x in shuffles) == 1
    assert [(r["n_rows"], r["n_unique_ts"], r["n_dup_ts"], r["n_days_utc"]) for r in coverage.collect()] == [(5, 5, 0, 1)]
