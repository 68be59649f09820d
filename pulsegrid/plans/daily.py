"""Daily metric jobs over the raw sample table.

Every job reads only the data types it needs (the type filter reaches the
Parquet scan), drops repeated samples, adds the time columns of its clock
and reduces to participant-days before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import clean as C
from pulsegrid.operators import daily as M
from pulsegrid.operators.dedupe import kept_samples
from pulsegrid.plans.common import KEPT_SAMPLES_SQL as _KEPT
from pulsegrid.plans.common import clean_samples, with_times
from pulsegrid.session import scratch_path
from pulsegrid.sources.stage import write_stage
from pulsegrid.sources.tables import device_samples


def _plausible(df: DataFrame, data_type: str) -> DataFrame:
    column, lo, hi = C.PLAUSIBLE_RANGES[data_type]
    return C.filter_plausible(df, column, lo, hi)


# ----------------------------------------------------------------- simple tier

def simple_daily_steps(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.simple_daily_steps(clean_samples(spark, root, [M.STEP], clock), clock)


def simple_daily_hr(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.simple_daily_hr(clean_samples(spark, root, [M.HEART_RATE], clock), clock)


def simple_daily_stress(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.simple_daily_stress(clean_samples(spark, root, [M.STRESS], clock), clock)


def daily_bbi_check(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.daily_bbi_check(clean_samples(spark, root, [M.ENHANCED_BBI], clock), clock)


def simple_daily_parts(spark: SparkSession, root: str, clock: str = "utc") -> dict[str, DataFrame]:
    return {
        "daily_steps_simple": simple_daily_steps(spark, root, clock),
        "daily_hr_simple": simple_daily_hr(spark, root, clock),
        "daily_stress_simple": simple_daily_stress(spark, root, clock),
        "daily_bbi_check": daily_bbi_check(spark, root, clock),
    }


def simple_daily_tables(spark: SparkSession, root: str, clock: str = "utc",
                        out: str | None = None) -> DataFrame:
    """Write the four unfiltered daily parts and their join; return the join.

    Each part is written and read back before the join, so the join reads
    four small daily tables instead of replaying four sample scans.
    """
    out = out or scratch_path(spark, "simple-daily")
    parts = simple_daily_parts(spark, root, clock)
    for name, table in parts.items():
        write_stage(table, f"{out}/{name}")
    stored = [spark.read.parquet(f"{out}/{name}") for name in parts]
    write_stage(M.combine_simple_daily(*stored), f"{out}/daily_all_simple")
    return spark.read.parquet(f"{out}/daily_all_simple")


# --------------------------------------------------------------- filtered tier

def wear_intervals(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.wear_intervals(clean_samples(spark, root, [M.BBI], clock), clock=clock)


def daily_adherence(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.daily_adherence(wear_intervals(spark, root, clock))


def bbi_differences(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    bbi = _plausible(clean_samples(spark, root, [M.BBI], clock), M.BBI)
    return M.bbi_differences(bbi, clock=clock)


def daily_hrv(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.daily_hrv(bbi_differences(spark, root, clock))


def daily_stress(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    stress = _plausible(clean_samples(spark, root, [M.STRESS], clock), M.STRESS)
    return M.daily_stress(stress, clock)


def hourly_steps_full(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.hourly_steps(clean_samples(spark, root, [M.STEP], clock), clock=clock)


def hourly_steps(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return hourly_steps_full(spark, root, clock).select(
        "participant_id", "hour_start", "date", "hourly_steps", "over_100_flag")


def daily_step_profile(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.daily_step_profile(hourly_steps(spark, root, clock))


def daily_step_totals(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.daily_step_totals(clean_samples(spark, root, [M.STEP], clock), clock)


def daily_steps(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return M.daily_steps(hourly_steps_full(spark, root, clock))


def daily_hr(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    hr = _plausible(clean_samples(spark, root, [M.HEART_RATE], clock), M.HEART_RATE)
    return M.daily_hr(hr, clock)


def daily_parts_from(spark: SparkSession, kept: DataFrame, clock: str = "utc") -> dict[str, DataFrame]:
    """The five filtered daily tables from kept samples of all types.

    The type filters sit above the dedup window on its partition key, so
    Catalyst pushes each one below it and into the scan: every branch reads
    and deduplicates only its own type.
    """
    def typed(data_type: str) -> DataFrame:
        return with_times(spark, kept.filter(F.col("data_type") == data_type), clock)

    bbi = typed(M.BBI)
    stress = _plausible(typed(M.STRESS), M.STRESS)
    return {
        "daily_adherence": M.daily_adherence(M.wear_intervals(bbi, clock=clock)),
        "daily_hrv": M.daily_hrv(M.bbi_differences(_plausible(bbi, M.BBI), clock=clock)),
        "daily_stress": M.daily_stress(stress, clock),
        "daily_steps": M.daily_steps(M.hourly_steps(typed(M.STEP), clock=clock)),
        "daily_hr": M.daily_hr(_plausible(typed(M.HEART_RATE), M.HEART_RATE), clock),
    }


def daily_parts(spark: SparkSession, root: str, clock: str = "utc") -> dict[str, DataFrame]:
    """The five filtered daily metric tables by their stored names."""
    return daily_parts_from(spark, kept_samples(device_samples(spark, root)), clock)


def combined_daily_table(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    """The study's daily table: five filtered parts joined by participant-day."""
    return M.combine_daily(*daily_parts(spark, root, clock).values())


def combined_daily_job(spark: SparkSession, root: str, clock: str = "utc",
                       out: str | None = None) -> DataFrame:
    """Write the five metric tables, their join and the duplicate-day check.

    Returns the stored joined table.  The duplicate check is empty when the
    join is right.
    """
    out = out or scratch_path(spark, "daily")
    parts = daily_parts(spark, root, clock)
    for name, table in parts.items():
        write_stage(table, f"{out}/{name}")
    stored = [spark.read.parquet(f"{out}/{name}") for name in parts]
    write_stage(M.combine_daily(*stored), f"{out}/daily_all")
    daily = spark.read.parquet(f"{out}/daily_all")
    write_stage(M.duplicate_days(daily), f"{out}/daily_duplicate_check")
    return daily


def combined_daily_table_local(spark: SparkSession, root: str) -> DataFrame:
    """The combined daily table on each participant's local clock."""
    return combined_daily_table(spark, root, clock="local")


def valid_day_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Combined daily rows with at least 70% wear time."""
    return M.valid_day_rows(combined_daily_table(spark, root))


def participant_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per participant: observed and valid days, medians of daily metrics."""
    from pulsegrid.operators.quality import participant_profile as profile

    return profile(combined_daily_table(spark, root))


UPSERT_COLUMNS = M.SIMPLE_DAILY_COLUMNS + ["adherence_weartime_24hr", "adherence_weartimepc_24hr"]


def fresh_daily_rows(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    """Daily rows recomputed from the samples: the simple tier plus adherence."""
    parts = list(simple_daily_parts(spark, root, clock).values())
    parts.append(daily_adherence(spark, root, clock))
    return M.outer_combine(parts, columns=UPSERT_COLUMNS)


def upsert_daily_rows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every fresh row plus the stored rows whose participant-day is not fresh.

    NULL dates match NULL dates.  All stored rows of a fresh key go; stored
    repeats of other keys stay as they are.  A null-safe anti join on the
    day key: both sides are daily tables, shuffled on that key.
    """
    keys = fresh.select("participant_id", "date")
    cond = [stored["participant_id"] == keys["participant_id"],
            stored["date"].eqNullSafe(keys["date"])]
    kept = stored.join(keys, cond, "left_anti")
    return fresh.select(*UPSERT_COLUMNS).unionByName(kept.select(*UPSERT_COLUMNS))


def daily_metrics_upsert(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Upsert rows recomputed from ``root``'s samples into the daily table at ``store``.

    The merged table replaces the stored one (staged first, since a query
    may not overwrite the path it reads); an interrupted replacement is
    finished first.  Returns the new stored table.
    """
    from pulsegrid.streaming.store import finish_interrupted, replace_partitions

    staging = f"{store.rstrip('/')}_staging"
    finish_interrupted(spark, store, [], staging)
    stored = spark.read.parquet(store)
    merged = upsert_daily_rows(stored, fresh_daily_rows(spark, root))
    replace_partitions(spark, store, merged, [], staging)
    return spark.read.parquet(store)


# ---------------------------------------------------------- reference SQL
# DuckDB statements for the UTC-clock daily queries, written as the
# textbook full-outer-join fold so they check the union-and-aggregate plan.

_DAILY_CTES = _KEPT + """
, bbi AS (SELECT * FROM kept WHERE data_type = 'garmin-device-bbi')
, wear AS (
  SELECT participant_id, unixTimestampInMs, d AS date, bbi IS NOT NULL AS worn,
         CASE WHEN unixTimestampInMs IS NULL THEN NULL ELSE lead(ts) OVER (
           PARTITION BY participant_id ORDER BY unixTimestampInMs NULLS LAST) END AS next_ts
  FROM bbi
), wear2 AS (
  SELECT *, CASE WHEN next_ts IS NULL OR next_ts < epoch_ms(unixTimestampInMs) THEN 0.0
                 ELSE least(epoch_ms(next_ts) - unixTimestampInMs, 300000) / 60000.0 END AS diff_min
  FROM wear
), adherence AS (
  SELECT participant_id, date, sum(CASE WHEN worn THEN diff_min ELSE 0 END) AS adherence_weartime_24hr,
         least(greatest(sum(CASE WHEN worn THEN diff_min ELSE 0 END) / 1440 * 100, 0), 100)
           AS adherence_weartimepc_24hr
  FROM wear2 GROUP BY ALL
), diffs AS (
  SELECT participant_id, unixTimestampInMs, d AS date, bbi,
         bbi - lag(bbi) OVER (PARTITION BY participant_id, d ORDER BY unixTimestampInMs) AS bbi_diff
  FROM bbi WHERE bbi BETWEEN 300 AND 2000
), diffs2 AS (
  SELECT *, bbi_diff * bbi_diff AS bbi_diff_sq,
         CASE WHEN abs(bbi_diff) > 50 THEN 1 ELSE 0 END AS rr50_flag FROM diffs
), hrv AS (
  SELECT participant_id, date, count(*) AS n_bbi, count(bbi_diff) AS n_bbi_diff,
         stddev_samp(bbi) AS hrv_sdrr_24hr, sqrt(avg(bbi_diff_sq)) AS hrv_rmssd_24hr,
         CAST(sum(rr50_flag) AS BIGINT) AS hrv_rr50_24hr,
         CASE WHEN count(bbi_diff) > 0 THEN sum(rr50_flag) / count(bbi_diff) END AS hrv_prr50_24hr
  FROM diffs2 GROUP BY ALL
), stress AS (
  SELECT participant_id, d AS date, count(*) AS n_stress, avg(stressLevel) AS stress_mean_24hr,
         min(stressLevel) AS stress_min_24hr, max(stressLevel) AS stress_max_24hr,
         stddev_samp(stressLevel) AS stress_sd_24hr,
         avg(CASE WHEN stressLevel BETWEEN 1 AND 25 THEN 1 ELSE 0 END) * 100 AS stress_rest_24hr,
         avg(CASE WHEN stressLevel BETWEEN 26 AND 50 THEN 1 ELSE 0 END) * 100 AS stress_low_24hr,
         avg(CASE WHEN stressLevel BETWEEN 51 AND 75 THEN 1 ELSE 0 END) * 100 AS stress_medium_24hr,
         avg(CASE WHEN stressLevel BETWEEN 76 AND 100 THEN 1 ELSE 0 END) * 100 AS stress_high_24hr
  FROM kept WHERE data_type = 'garmin-device-stress' AND stressLevel BETWEEN 1 AND 100 GROUP BY ALL
), hourly AS (
  SELECT participant_id, date_trunc('hour', ts) AS hour_start,
         CAST(date_trunc('hour', ts) AS DATE) AS date, coalesce(sum(steps), 0) AS hourly_steps,
         CASE WHEN coalesce(sum(steps), 0) > 100 THEN 1 ELSE 0 END AS over_100_flag
  FROM kept WHERE data_type = 'garmin-device-step' GROUP BY ALL
), profile AS (
  SELECT participant_id, date, min(hourly_steps) AS steps_minhourlysteps_24hr,
         max(hourly_steps) AS steps_maxhourlysteps_24hr, avg(hourly_steps) AS steps_meanhourlysteps_24hr,
         stddev_samp(hourly_steps) AS steps_sdhourlysteps_24hr,
         avg(over_100_flag) * 100 AS steps_pcstepsover100_24hr, count(*) AS n_hours_with_data
  FROM hourly GROUP BY ALL
), totals AS (
  SELECT participant_id, d AS date, max(totalSteps) AS steps_totalsteps_24hr,
         coalesce(sum(steps), 0) AS steps_sumsteps_24hr, count(*) AS n_rows_steps
  FROM kept WHERE data_type = 'garmin-device-step' GROUP BY ALL
), steps AS (
  SELECT coalesce(t.participant_id, p.participant_id) AS participant_id,
         coalesce(t.date, p.date) AS date, t.* EXCLUDE (participant_id, date),
         p.* EXCLUDE (participant_id, date)
  FROM totals t FULL JOIN profile p
    ON t.participant_id = p.participant_id AND t.date IS NOT DISTINCT FROM p.date
), hr AS (
  SELECT participant_id, d AS date, count(*) AS n_hr, avg(beatsPerMinute) AS hr_mean_24hr,
         min(beatsPerMinute) AS hr_min_24hr, max(beatsPerMinute) AS hr_max_24hr,
         stddev_samp(beatsPerMinute) AS hr_sd_24hr
  FROM kept WHERE data_type = 'garmin-device-heart-rate' AND beatsPerMinute BETWEEN 20 AND 250
  GROUP BY ALL
)"""

WEAR_INTERVALS_SQL = _DAILY_CTES + """
SELECT participant_id, unixTimestampInMs, date, worn, next_ts, diff_min,
       CASE WHEN worn THEN diff_min ELSE 0.0 END AS wear_min FROM wear2"""

DAILY_ADHERENCE_SQL = _DAILY_CTES + "\nSELECT * FROM adherence"

BBI_DIFFERENCES_SQL = _DAILY_CTES + "\nSELECT * FROM diffs2"

DAILY_HRV_SQL = _DAILY_CTES + "\nSELECT * FROM hrv"

DAILY_STRESS_SQL = _DAILY_CTES + "\nSELECT * FROM stress"

HOURLY_STEPS_SQL = _DAILY_CTES + "\nSELECT * FROM hourly"

DAILY_STEP_PROFILE_SQL = _DAILY_CTES + "\nSELECT * FROM profile"

DAILY_STEP_TOTALS_SQL = _DAILY_CTES + "\nSELECT * FROM totals"

DAILY_STEPS_SQL = _DAILY_CTES + "\nSELECT * FROM steps"

DAILY_HR_SQL = _DAILY_CTES + "\nSELECT * FROM hr"

COMBINED_DAILY_TABLE_SQL = _DAILY_CTES + """
, j1 AS (
  SELECT coalesce(a.participant_id, h.participant_id) AS participant_id,
         coalesce(a.date, h.date) AS date, a.* EXCLUDE (participant_id, date),
         h.* EXCLUDE (participant_id, date)
  FROM adherence a FULL JOIN hrv h
    ON a.participant_id = h.participant_id AND a.date IS NOT DISTINCT FROM h.date
), j2 AS (
  SELECT coalesce(j1.participant_id, s.participant_id) AS participant_id,
         coalesce(j1.date, s.date) AS date, j1.* EXCLUDE (participant_id, date),
         s.* EXCLUDE (participant_id, date)
  FROM j1 FULL JOIN stress s
    ON j1.participant_id = s.participant_id AND j1.date IS NOT DISTINCT FROM s.date
), j3 AS (
  SELECT coalesce(j2.participant_id, st.participant_id) AS participant_id,
         coalesce(j2.date, st.date) AS date, j2.* EXCLUDE (participant_id, date),
         st.* EXCLUDE (participant_id, date)
  FROM j2 FULL JOIN steps st
    ON j2.participant_id = st.participant_id AND j2.date IS NOT DISTINCT FROM st.date
)
SELECT coalesce(j3.participant_id, hr.participant_id) AS participant_id,
       coalesce(j3.date, hr.date) AS date, j3.* EXCLUDE (participant_id, date),
       hr.* EXCLUDE (participant_id, date)
FROM j3 FULL JOIN hr
  ON j3.participant_id = hr.participant_id AND j3.date IS NOT DISTINCT FROM hr.date"""

VALID_DAY_METRICS_SQL = ("WITH combined AS (" + COMBINED_DAILY_TABLE_SQL.replace("\n", "\n  ")
                         + "\n)\nSELECT * FROM combined WHERE adherence_weartimepc_24hr >= 70")

_SIMPLE_CTES = _KEPT + """
, st AS (
  SELECT participant_id, d AS date, coalesce(sum(steps), 0) AS steps_sum_24hr,
         max(totalSteps) AS steps_max_total_24hr, count(*) AS n_rows_step
  FROM kept WHERE data_type = 'garmin-device-step' GROUP BY ALL
), h AS (
  SELECT participant_id, d AS date, avg(beatsPerMinute) AS hr_mean_24hr,
         min(beatsPerMinute) AS hr_min_24hr, max(beatsPerMinute) AS hr_max_24hr, count(*) AS n_rows_hr
  FROM kept WHERE data_type = 'garmin-device-heart-rate' AND beatsPerMinute IS NOT NULL GROUP BY ALL
), s AS (
  SELECT participant_id, d AS date, avg(stressLevel) AS stress_mean_24hr,
         max(stressLevel) AS stress_max_24hr, count(*) AS n_rows_stress
  FROM kept WHERE data_type = 'garmin-device-stress' AND stressLevel IS NOT NULL GROUP BY ALL
), b AS (
  SELECT participant_id, d AS date, count(*) AS n_rows_bbi, count(bbi) AS n_nonmissing_bbi,
         avg(bbi) AS mean_bbi_24hr, stddev_samp(bbi) AS sd_bbi_24hr
  FROM kept WHERE data_type = 'garmin-device-enhanced-bbi' GROUP BY ALL
)"""

SIMPLE_DAILY_STEPS_SQL = _SIMPLE_CTES + "\nSELECT * FROM st"

SIMPLE_DAILY_HR_SQL = _SIMPLE_CTES + "\nSELECT * FROM h"

SIMPLE_DAILY_STRESS_SQL = _SIMPLE_CTES + "\nSELECT * FROM s"

DAILY_BBI_CHECK_SQL = _SIMPLE_CTES + "\nSELECT * FROM b"

SIMPLE_DAILY_TABLES_SQL = _SIMPLE_CTES + """
, k AS (SELECT participant_id, date FROM st UNION SELECT participant_id, date FROM h
        UNION SELECT participant_id, date FROM s UNION SELECT participant_id, date FROM b)
SELECT k.participant_id, k.date, st.* EXCLUDE (participant_id, date),
       h.* EXCLUDE (participant_id, date), s.* EXCLUDE (participant_id, date),
       b.* EXCLUDE (participant_id, date)
FROM k
LEFT JOIN st ON st.participant_id = k.participant_id AND st.date IS NOT DISTINCT FROM k.date
LEFT JOIN h ON h.participant_id = k.participant_id AND h.date IS NOT DISTINCT FROM k.date
LEFT JOIN s ON s.participant_id = k.participant_id AND s.date IS NOT DISTINCT FROM k.date
LEFT JOIN b ON b.participant_id = k.participant_id AND b.date IS NOT DISTINCT FROM k.date"""
