"""Hand-worked cases at every threshold, on small rows built here.

Participants, times and measures below are made up for the tests.
"""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import clean as C
from pulsegrid.operators import daily as M
from pulsegrid.operators import quality as Q
from pulsegrid.operators import sleep as W
from pulsegrid.operators.dedupe import dedupe_observations
from pulsegrid.sources.tables import SAMPLE_SCHEMA

DAY = 1704067200000  # 2024-01-01 00:00 UTC
MIN = 60_000


def samples(spark, rows):
    """Sample rows from (data_type, ms, {measure: value}) with fixed provenance."""
    out = []
    for i, (dtype, ms, measures) in enumerate(rows):
        m = {"bbi": None, "beatsPerMinute": None, "stressLevel": None, "steps": None,
             "totalSteps": None, "zeroCrossingCount": None, "spo2": None,
             **{k: None if v is None else float(v) for k, v in measures.items()}}
        out.append(("P1", "b" * 32, dtype, "f.csv", i + 1, "UTC", ms, None, "watch",
                    m["bbi"], m["beatsPerMinute"], m["stressLevel"], m["steps"],
                    m["totalSteps"], m["zeroCrossingCount"], m["spo2"]))
    return C.add_utc_time(spark.createDataFrame(out, SAMPLE_SCHEMA))


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6))


def test_daily_hrv_worked_example(spark):
    beats = [800, 850, 299, 901, None, 2000, 2001, 300]
    df = samples(spark, [(M.BBI, DAY + i * 1000, {"bbi": b}) for i, b in enumerate(beats)])
    plausible = C.filter_plausible(df, "bbi", 300, 2000)
    row = M.daily_hrv(M.bbi_differences(plausible)).first()
    assert (row.n_bbi, row.n_bbi_diff, row.hrv_rr50_24hr) == (5, 4, 3)
    assert close(row.hrv_sdrr_24hr, 624.071470) and close(row.hrv_rmssd_24hr, 1012.781072)
    assert close(row.hrv_prr50_24hr, 0.75)


def test_daily_hrv_single_beat(spark):
    df = samples(spark, [(M.BBI, DAY, {"bbi": 800.0})])
    row = M.daily_hrv(M.bbi_differences(df)).first()
    assert (row.n_bbi, row.n_bbi_diff, row.hrv_rr50_24hr) == (1, 0, 0)
    assert row.hrv_sdrr_24hr is None and row.hrv_rmssd_24hr is None and row.hrv_prr50_24hr is None


def test_daily_adherence_across_midnight(spark):
    t = DAY + 23 * 3600_000 + 40 * MIN
    rows = [(t, 800.0), (t + 30_000, None), (t + MIN, 810.0), (t + 2 * MIN, 820.0),
            (DAY + 86_400_000 + 10 * MIN, 800.0), (DAY + 86_400_000 + 12 * MIN, 790.0)]
    df = samples(spark, [(M.BBI, ms, {"bbi": b}) for ms, b in rows])
    out = {r.date: r for r in M.daily_adherence(M.wear_intervals(df)).collect()}
    assert close(out[date(2024, 1, 1)].adherence_weartime_24hr, 6.5)
    assert close(out[date(2024, 1, 1)].adherence_weartimepc_24hr, 0.451389)
    assert close(out[date(2024, 1, 2)].adherence_weartime_24hr, 2.0)
    assert close(out[date(2024, 1, 2)].adherence_weartimepc_24hr, 0.138889)


STRESS = [-2, -1, 0, 1, 25, 25.5, 26, 50, 51, 75, 76, 100, 101, None]


def test_daily_stress_bands(spark):
    df = samples(spark, [(M.STRESS, DAY + i * MIN, {"stressLevel": v}) for i, v in enumerate(STRESS)])
    row = M.daily_stress(C.filter_plausible(df, "stressLevel", 1, 100)).first()
    assert row.n_stress == 9 and close(row.stress_mean_24hr, 47.722222)
    assert (row.stress_min_24hr, row.stress_max_24hr) == (1, 100)
    assert close(row.stress_sd_24hr, 31.538777)
    for band in ("rest", "low", "medium", "high"):
        assert close(row[f"stress_{band}_24hr"], 22.222222)


def test_simple_daily_stress_keeps_codes(spark):
    df = samples(spark, [(M.STRESS, DAY + i * MIN, {"stressLevel": v}) for i, v in enumerate(STRESS)])
    row = M.simple_daily_stress(df).first()
    assert row.n_rows_stress == 13 and close(row.stress_mean_24hr, 40.576923)
    assert row.stress_max_24hr == 101


HR = [19, 20, 60, 250, 251, None]


def test_daily_hr_filtered_and_simple(spark):
    df = samples(spark, [(M.HEART_RATE, DAY + i * MIN, {"beatsPerMinute": v}) for i, v in enumerate(HR)])
    row = M.daily_hr(C.filter_plausible(df, "beatsPerMinute", 20, 250)).first()
    assert (row.n_hr, row.hr_min_24hr, row.hr_max_24hr) == (3, 20, 250)
    assert close(row.hr_mean_24hr, 110) and close(row.hr_sd_24hr, 122.882057)
    simple = M.simple_daily_hr(df).first()
    assert (simple.n_rows_hr, simple.hr_min_24hr, simple.hr_max_24hr) == (5, 19, 251)
    assert close(simple.hr_mean_24hr, 120)


def test_daily_steps_from_hours(spark):
    h = 3600_000
    rows = [(8 * h + 10 * MIN, 60, 60), (8 * h + 40 * MIN, 40, 100), (9 * h + 5 * MIN, 101, 201),
            (11 * h, None, None)]
    df = samples(spark, [(M.STEP, DAY + ms, {"steps": s, "totalSteps": t}) for ms, s, t in rows])
    row = M.daily_steps(M.hourly_steps(df)).first()
    assert (row.steps_totalsteps_24hr, row.steps_sumsteps_24hr, row.n_rows_steps) == (201, 201, 4)
    assert (row.steps_minhourlysteps_24hr, row.steps_maxhourlysteps_24hr) == (0, 101)
    assert close(row.steps_meanhourlysteps_24hr, 67) and close(row.steps_sdhourlysteps_24hr, 58.025856)
    assert close(row.steps_pcstepsover100_24hr, 33.333333) and row.n_hours_with_data == 3


def test_valid_days_threshold(spark):
    df = spark.createDataFrame([("P1", 69.9), ("P1", 70.0), ("P1", 100.0), ("P2", None)],
                               "participant_id string, adherence_weartimepc_24hr double")
    out = {r.participant_id: r.n_valid_days for r in Q.valid_days(df).collect()}
    assert out == {"P1": 2, "P2": 0}


def test_dedupe_first_in_read_order(spark):
    rows = [("P1", "b", "garmin-device-bbi", "f.csv", 1, None, 1000, None, None, 900.0,
             None, None, None, None, None, None),
            ("P1", "a", "garmin-device-bbi", "f.csv", 9, None, 1000, None, None, 800.0,
             None, None, None, None, None, None),
            ("P1", "a", "garmin-device-heart-rate", "g.csv", 2, None, 1000, None, None, None,
             60.0, None, None, None, None, None),
            ("P1", "a", "garmin-device-bbi", "f.csv", 3, None, None, None, None, float("nan"),
             None, None, None, None, None, None),
            ("P1", "a", "garmin-device-bbi", "f.csv", 4, None, None, None, None, 1.0,
             None, None, None, None, None, None)]
    raw = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    kept = dedupe_observations(raw)
    got = sorted(((r.data_type, r.unixTimestampInMs or -1, r.bbi, r.line_no) for r in kept.collect()),
                 key=str)
    assert got == sorted([("garmin-device-bbi", -1, None, 3), ("garmin-device-bbi", 1000, 800.0, 9),
                          ("garmin-device-heart-rate", 1000, None, 2)], key=str)
    again = dedupe_observations(kept)
    assert again.count() == kept.count()


def test_local_time_and_fallback(spark):
    rows = [("P1", "a", "x", "f", i, tz, 1719790200123, None, None, None, None, None, None,
             None, None, None)
            for i, tz in enumerate(["Europe/London", " Europe/London ", "", "Mars/Base", "+01:00",
                                    "BST", "europe/london", None])]
    df = C.add_time_columns(spark, spark.createDataFrame(rows, SAMPLE_SCHEMA))
    out = sorted((r.line_no, r.timezone_used, r.ts_local, r.date_local, r.hour_local, r.hour_utc)
                 for r in df.collect())
    london = (datetime(2024, 7, 1, 0, 30, 0, 123000), date(2024, 7, 1), 0)
    utc = (datetime(2024, 6, 30, 23, 30, 0, 123000), date(2024, 6, 30), 23)
    assert out[0][1:5] == ("Europe/London", *london) and out[1][1:5] == ("Europe/London", *london)
    for r in out[2:]:
        assert r[1:5] == ("UTC_fallback", *utc)
    assert all(r[5] == 23 for r in out)


def runs_to_flags(spec):
    flags = []
    for part in spec.split():
        flags += [part[0] == "T"] * int(part[1:])
    return flags


def flags_to_runs(flags):
    out, prev, n = [], None, 0
    for f in flags:
        if f == prev:
            n += 1
        else:
            if prev is not None:
                out.append(("T" if prev else "F") + str(n))
            prev, n = f, 1
    out.append(("T" if prev else "F") + str(n))
    return " ".join(out)


def night_grid(spark, column, spec, start=DAY + 21 * 3600_000):
    flags = runs_to_flags(spec)
    rows = [("P1", start + i * MIN, date(2024, 1, 2), f) for i, f in enumerate(flags)]
    return spark.createDataFrame(rows, f"participant_id string, minute_ms long, "
                                       f"monitoring_date date, {column} boolean")


@pytest.mark.parametrize("spec,expected", [("T2 F2 T1", "T5"),
                                           ("F3 T5 F10 T5 F11 T20 F2", "F3 T20 F11 T20 F2")])
def test_bridge_gaps(spark, spec, expected):
    df = W.bridge_gaps(night_grid(spark, "sleep_smooth", spec))
    flags = [r.sleep_bridge for r in df.orderBy("minute_ms").collect()]
    assert flags_to_runs(flags) == expected
    again = W.bridge_gaps(df.drop("sleep_smooth").withColumnRenamed("sleep_bridge", "sleep_smooth"))
    assert [r.sleep_bridge for r in again.orderBy("minute_ms").collect()] == flags


@pytest.mark.parametrize("spec,expected", [("T20 F5 T20", "T45"), ("T20 F6 T20", "T20 F6 T20")])
def test_smooth_wear(spark, spec, expected):
    grid = night_grid(spark, "wear_raw", spec).withColumn("chunk", W.chunk_of(F.col("minute_ms")))
    flags = [r.wear for r in W.smooth_wear(grid).orderBy("minute_ms").collect()]
    assert flags_to_runs(flags) == expected


def test_smooth_wear_across_chunks(spark):
    # 20:00 UTC starts a new chunk; the frame must see the minutes before it.
    start = DAY + 19 * 3600_000 + 40 * MIN
    grid = night_grid(spark, "wear_raw", "T20 F5 T20", start=start).withColumn(
        "chunk", W.chunk_of(F.col("minute_ms")))
    assert grid.select("chunk").distinct().count() == 2
    flags = [r.wear for r in W.smooth_wear(grid).orderBy("minute_ms").collect()]
    assert flags_to_runs(flags) == "T45"


def test_smooth_sleep(spark):
    df = W.smooth_sleep(night_grid(spark, "sleep_raw", "T5 F2 T5 F3 T5"))
    assert flags_to_runs([r.sleep_smooth for r in df.orderBy("minute_ms").collect()]) == "T12 F3 T5"


def test_keep_long_runs(spark):
    df = W.keep_long_runs(night_grid(spark, "sleep_bridge", "T19 F11 T20"))
    rows = df.orderBy("minute_ms").collect()
    assert flags_to_runs([r.sleep for r in rows]) == "F30 T20"
    assert [r.sleep_run for r in rows][::10] == [1, 1, 2, 3, 3]


def test_one_night_end_to_end(spark):
    start = DAY + 21 * 3600_000
    zc = [100] * 30 + [10] * 30 + [100] * 8 + [10] * 22 + [100] * 30
    rows = [("P1", "b", "garmin-device-zero-crossing", "z.csv", i, "UTC", start + i * MIN, None,
             None, None, None, None, None, None, float(v), None) for i, v in enumerate(zc)]
    rows += [("P1", "b", "garmin-device-heart-rate", "h.csv", i, "UTC", start + i * MIN, None,
              None, None, 60.0, None, None, None, None, None) for i in range(120)]
    states = W.minute_states(spark.createDataFrame(rows, SAMPLE_SCHEMA), spark)
    periods = W.period_summary(states).orderBy("period_id").collect()
    got = [(p.period_id, p.state, p.period_start.strftime("%H:%M"), p.period_end.strftime("%H:%M"),
            p.n_minutes, round(p.zc_mean, 6), p.steps_sum) for p in periods]
    assert got == [(1, "wake", "21:00", "21:30", 30, 100.0, 0.0),
                   (2, "sleep", "21:30", "22:30", 60, 22.0, 0.0),
                   (3, "wake", "22:30", "23:00", 30, 100.0, 0.0)]
    assert all(p.monitoring_date == date(2024, 1, 2) for p in periods)
    daily = {r.state: r.total_minutes for r in W.daily_state_summary(states).collect()}
    assert daily == {"sleep": 60, "wake": 60}


def test_periods_continue_across_chunks(spark):
    # Three days of minutes with wear switching every 7 hours: period numbers
    # must run on across the 20:00 chunk boundaries without restarting.
    start = DAY
    rows = []
    for i in range(3 * 1440):
        worn = (i // 420) % 2 == 0
        rows.append(("P1", "b", "garmin-device-heart-rate", "h.csv", i, "UTC", start + i * MIN,
                     None, None, None, 80.0 if worn else 0.0, None, None, None, None, None))
    states = W.minute_states(spark.createDataFrame(rows, SAMPLE_SCHEMA), spark)
    ordered = [(r.state, r.period_id) for r in states.orderBy("minute_ms").collect()]
    expected, pid, prev = [], 0, None
    for state, _ in ordered:
        if state != prev:
            pid, prev = pid + 1, state
        expected.append(pid)
    assert [p for _, p in ordered] == expected


def test_local_night_is_shorter_at_spring_change(spark):
    # London moves to summer time at 01:00 UTC on 2024-03-31, so the night
    # from 20:00 to 12:00 local time lasts 15 hours instead of 16.
    start = 1711821600000  # 2024-03-30 18:00 UTC
    rows = [("P1", "b", "garmin-device-heart-rate", "h.csv", i, "Europe/London", start + i * MIN,
             None, None, None, 60.0, None, None, None, None, None) for i in range(20 * 60)]
    states = W.minute_states(spark.createDataFrame(rows, SAMPLE_SCHEMA), spark, clock="local")
    night = states.filter(F.col("in_night") & (F.col("monitoring_date") == date(2024, 3, 31)))
    assert night.count() == 15 * 60
    utc = W.minute_states(spark.createDataFrame(rows, SAMPLE_SCHEMA), spark)
    utc_night = utc.filter(F.col("in_night") & (F.col("monitoring_date") == date(2024, 3, 31)))
    assert utc_night.count() == 16 * 60


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("evening,minutes", [(1711839600000, 420), (1729983600000 - 3600_000, 540)])
def test_sleep_spans_a_clock_change(spark, session_zone, evening, minutes):
    # London, asleep from 23:00 to 07:00 by the clock: 2024-03-30 loses an hour, 2024-10-26 gains one.
    rows = []
    for i in range(-60, minutes + 60):
        asleep = 0 <= i < minutes
        common = ("P1", "b", "garmin-device-zero-crossing", "z.csv", i + 61, "Europe/London", evening + i * MIN)
        rows.append((*common, None, None, None, 60.0, None, None, None, 0.0 if asleep else 100.0, None))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        states = W.minute_states(spark.createDataFrame(rows, SAMPLE_SCHEMA), spark, clock="local")
        period = W.period_summary(states, local=True).filter("state = 'sleep'").collect()
        night = W.night_summary(states).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(p.period_start_local.hour, p.period_end_local.hour, p.duration_min) for p in period] == [(23, 7, minutes)]
    assert [(n.sleep_onset_local.hour, n.sleep_end_local.hour, n.sleep_span_min, n.sleep_minutes, n.waso_min, n.n_minutes)
            for n in night] == [(23, 7, minutes, minutes, 0, minutes + 120)]


def test_value_summary_interpolates(spark):
    rows = [("a", float(v)) for v in (10, 1, 3, 2)] + [("b", 5.0)] * 7 + [("a", None), ("c", None)]
    rows += [("d", float(v % 1000)) for v in range(5000)]
    got = {r.variable: r for r in Q.value_summary(spark.createDataFrame(rows, "variable string, value double"), ["variable"]).collect()}
    assert (got["a"].q1, got["a"].median, got["a"].q3, got["a"].n_null) == (1.75, 2.5, 4.75, 1)
    assert (got["b"].q1, got["b"].median, got["b"].max) == (5, 5, 5)
    assert (got["c"].q1, got["c"]["mean"], got["c"].n_null) == (None, None, 1)
    assert (got["d"].q1, got["d"].median, got["d"].q3) == (249.75, 499.5, 749.25)
