"""Labels, coverage, histograms, names and stage tables, worked out by hand on rows made up here."""

from datetime import date, datetime

from pulsegrid.operators import quality as Q
from pulsegrid.operators import sleep as W
from pulsegrid.operators.approx import approx_metric_quantiles
from pulsegrid.sources import stage

MIN, DAY = 60_000, 86_400_000
SAMPLE = "participant_id string, data_type string, unixTimestampInMs long, bbi double, beatsPerMinute double, stressLevel double, steps double, zeroCrossingCount double"


def test_samples_get_the_labels_of_their_minute(spark):
    night = date(2024, 1, 2)
    states = spark.createDataFrame([("A", k * MIN, night, True, True, True, True, True, 30, True, "sleep", 1) for k in range(2)] + [("A", 2 * MIN, night, False, False, False, False, False, 0, False, "nonwear", 2)],
                                   "participant_id string, minute_ms long, monitoring_date date, wear_raw boolean, wear boolean, sleep_raw boolean, sleep_smooth boolean, "
                                   "sleep_bridge boolean, sleep_run_length int, sleep boolean, state string, period_id long")
    rows = [("A", "x", 59_999, 800.0, None, None, None, None), ("A", "y", 60_000, 900.0, 50.0, -1.0, 3.0, 10.0), ("A", "x", 2 * MIN, 1.0, None, None, None, None),
            ("A", "x", None, 2.0, None, None, None, None), ("B", "x", 0, 3.0, None, None, None, None)]
    labelled = W.label_observations(spark.createDataFrame(rows, SAMPLE), states)
    assert {(r.participant_id, r.unixTimestampInMs): (r.state, r.period_id) for r in labelled.collect()} == {
        ("A", 59_999): ("sleep", 1), ("A", 60_000): ("sleep", 1), ("A", 2 * MIN): ("nonwear", 2), ("A", None): (None, None), ("B", 0): (None, None)}
    (row,) = W.period_signal_summary(labelled).collect()
    assert (row.period_id, row.n_rows, row.bbi_mean, row.hr_mean, row.hr_sd, row.stress_mean, row.steps_sum, row.zeroCrossing_mean) == (1, 2, 850.0, 50.0, None, -1.0, 3.0, 10.0)
    assert round(row.bbi_sd, 6) == 70.710678 and row.period_end - row.period_start == datetime(1970, 1, 1, 0, 0, 0, 1000) - datetime(1970, 1, 1)


def test_periods_keep_their_numbers_without_non_wear(spark):
    periods = spark.createDataFrame([(1, "wake"), (2, "nonwear"), (3, "sleep")], "period_id long, state string")
    assert sorted(r.period_id for r in W.sleep_wake_periods(periods).collect()) == [1, 3]


def test_coverage_counts_days_on_both_clocks(spark):
    rows = [("A", "x", 0, 0, -1), ("A", "x", DAY - 1, 0, 0), ("A", "x", DAY - 1, 0, 0), ("A", "x", None, None, None), ("A", "y", 5, 0, 0)]
    day = lambda k: None if k is None else date.fromordinal(date(1970, 1, 1).toordinal() + k)
    table = spark.createDataFrame([(*x[:3], day(x[3]), day(x[4])) for x in rows], "participant_id string, data_type string, unixTimestampInMs long, date_utc date, date_local date")
    got = {r.data_type: (r.n_rows, r.n_days_utc, r.n_days_local, r.n_unique_ts, r.n_dup_ts) for r in Q.qc_coverage(table).collect()}
    assert got == {"x": (4, 2, 3, 3, 1), "y": (1, 1, 1, 1, 0)}


def test_histogram_bins(spark):
    values = [("a", float(x)) for x in (0, 1, 2, 9, 10)] + [("a", None), ("b", 7.0), ("b", 7.0), ("c", None)]
    got = sorted(map(tuple, Q.histogram(spark.createDataFrame(values, "variable string, value double"), 5).collect()))
    assert got == [("a", 1, 0.0, 2.0, 2), ("a", 2, 2.0, 4.0, 1), ("a", 3, 4.0, 6.0, 0), ("a", 4, 6.0, 8.0, 0), ("a", 5, 8.0, 10.0, 2), ("b", 1, 7.0, 7.0, 2)]


def test_empty_tables_have_a_row_for_each_column(spark):
    none = spark.createDataFrame([], "participant_id string, date date, hr_mean_24hr double, n_hr long")
    assert [tuple(r) for r in Q.missingness(none).collect()] == [("hr_mean_24hr", 0, 0, None)]
    assert sorted(map(tuple, Q.column_summary(none).collect())) == [(c, *[None] * 6, 0) for c in ("hr_mean_24hr", "n_hr")]
    assert sorted(map(tuple, approx_metric_quantiles(none).collect())) == [("hr_mean_24hr", None, None, None), ("n_hr", None, None, None)]


def test_stage_tables(spark, tmp_path):
    rows = spark.createDataFrame([("garmin-a", 1), ("garmin-a", 2), ("garmin_a", 3), ("b c", 4)], "data_type string, x int")
    stage.write_by_type(rows, str(tmp_path / "types"))
    stored = spark.read.parquet(str(tmp_path / "types"))
    assert {(r.type_key, r.x) for r in stored.collect()} == {("garmin_a", 1), ("garmin_a", 2), ("garmin_a", 3), ("b_c", 4)}
    assert stage.read_stage(spark, str(tmp_path / "none"), optional=True) is None
    for n in (3, 2):
        stage.write_stage(rows.limit(n), str(tmp_path / "table"))
    assert stage.read_stage(spark, str(tmp_path / "table")).count() == 2
