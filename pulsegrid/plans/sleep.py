"""Sleep, wake and non-wear jobs over the raw sample table.

The minute table is built once per job from the kept samples of every data
type.  Jobs that derive several outputs from it first write it to the
shared checkpoint folder and read it back, so the outputs do not recompute
the grid and its windows, and a lost executor does not replay the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import daily as M
from pulsegrid.operators import sleep as W
from pulsegrid.operators.dedupe import kept_by_minute
from pulsegrid.plans.common import KEPT_SAMPLES_SQL as _KEPT
from pulsegrid.session import scratch_path
from pulsegrid.sources.tables import device_samples

PID = "participant_id"


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return kept_by_minute(device_samples(spark, root))


def _states(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    return W.minute_states(_kept(spark, root), spark, clock)


def minute_wear(spark: SparkSession, root: str) -> DataFrame:
    grid = W.worn_minutes(_kept(spark, root), spark)
    return grid.select(PID, F.timestamp_millis("minute_ms").alias("minute"), "wear_raw", "wear")


def minute_signals(spark: SparkSession, root: str) -> DataFrame:
    signals = W.minute_signals(_kept(spark, root))
    return signals.select(PID, F.timestamp_millis("minute_ms").alias("minute"), "zc", "hr", "steps")


def minute_features(spark: SparkSession, root: str) -> DataFrame:
    grid = W.worn_minutes(_kept(spark, root), spark)
    return grid.select(PID, F.timestamp_millis("minute_ms").alias("minute"), "wear_raw", "wear",
                       "zc", "hr", "steps", "hour", "date", "monitoring_date", "in_night")


def sleep_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _states(spark, root).select(PID, "minute", "monitoring_date", "sleep_raw")


def smooth_sleep(spark: SparkSession, root: str) -> DataFrame:
    return _states(spark, root).select(PID, "minute", "monitoring_date", "sleep_smooth")


def bridge_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _states(spark, root).select(PID, "minute", "monitoring_date", "sleep_bridge")


def keep_long_runs(spark: SparkSession, root: str) -> DataFrame:
    return _states(spark, root).select(PID, "minute", "monitoring_date", "sleep_run",
                                       "sleep_run_length", "sleep")


def classify_minutes(spark: SparkSession, root: str) -> DataFrame:
    return _states(spark, root).select(PID, "minute", "monitoring_date", "state")


def assign_periods(spark: SparkSession, root: str) -> DataFrame:
    return _states(spark, root).select(PID, "minute", "state", "state_change", "period_id")


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    return W.period_summary(_states(spark, root))


def sleep_wake_periods(spark: SparkSession, root: str) -> DataFrame:
    return W.sleep_wake_periods(W.period_summary(_states(spark, root)))


LABEL_OUTPUT = [PID, "data_type", "unixTimestampInMs", "minute", *W.LABEL_COLUMNS]


def label_observations(spark: SparkSession, root: str) -> DataFrame:
    kept = _kept(spark, root)
    states = W.minute_states(kept, spark)
    return W.label_observations(kept, states).select(*LABEL_OUTPUT)


def period_signal_summary(spark: SparkSession, root: str) -> DataFrame:
    kept = _kept(spark, root)
    labeled = W.label_observations(kept, W.minute_states(kept, spark))
    return W.period_signal_summary(labeled)


def daily_state_summary(spark: SparkSession, root: str) -> DataFrame:
    return W.daily_state_summary(_states(spark, root))


def sleep_wake_local(spark: SparkSession, root: str) -> DataFrame:
    return _states(spark, root, "local").select(PID, "minute", "monitoring_date", "state", "period_id")


def sleep_wake_local_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each state period on the local clock, to compare nights across clock changes."""
    return W.period_summary(_states(spark, root, "local"), local=True)


def sleep_night_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sleep onset, final waking and time awake in between, of each local night."""
    return W.night_summary(_states(spark, root, "local"))


def nightly_hrv_from_labels(labeled: DataFrame, lo: float = 300.0, hi: float = 2000.0) -> DataFrame:
    """HRV of each night's sleep from plausible BBI samples labelled sleep.

    Differences run between consecutive such beats within the night, so
    they span wake minutes and dropped beats.
    """
    beats = labeled.filter((F.col("data_type") == M.BBI) & (F.col("state") == "sleep")
                           & (F.col("bbi") >= lo) & (F.col("bbi") <= hi))
    diffs = M.bbi_differences(beats.withColumn("date_utc", F.col("monitoring_date")))
    return (diffs.groupBy(PID, F.col("date").alias("monitoring_date"))
                 .agg(*M.hrv_aggregates(suffix="")))


def nightly_hrv(spark: SparkSession, root: str, clock: str = "utc") -> DataFrame:
    kept = _kept(spark, root)
    labeled = W.label_observations(kept, W.minute_states(kept, spark, clock))
    return nightly_hrv_from_labels(labeled)


def nightly_hrv_local(spark: SparkSession, root: str) -> DataFrame:
    """HRV of each night's sleep, with nights on the participant's local clock."""
    return nightly_hrv(spark, root, "local")


MINUTE_OUTPUT = [PID, "minute", "monitoring_date", "wear_raw", "wear", "sleep", "state", "period_id"]


def sleep_wake_labelling(spark: SparkSession, root: str, out: str | None = None,
                         clock: str = "utc") -> DataFrame:
    """Label every minute and write the minute states and five summaries.

    Writes under ``out`` (a fresh folder below the checkpoint root if not
    given): ``minute_states``, ``period_summary``, ``sleep_wake_periods``,
    ``label_observations``, ``period_signal_summary`` and
    ``daily_state_summary``.  Returns the stored minute states.
    """
    out = out or scratch_path(spark, "sleep-wake")
    kept = _kept(spark, root)
    W.minute_states(kept, spark, clock).write.mode("overwrite").parquet(f"{out}/minute_states_full")
    states = spark.read.parquet(f"{out}/minute_states_full")
    states.select(*MINUTE_OUTPUT).write.mode("overwrite").parquet(f"{out}/minute_states")
    periods = W.period_summary(states)
    periods.write.mode("overwrite").parquet(f"{out}/period_summary")
    stored_periods = spark.read.parquet(f"{out}/period_summary")
    W.sleep_wake_periods(stored_periods).write.mode("overwrite").parquet(f"{out}/sleep_wake_periods")
    # Samples are deduplicated and joined with their labels once, for both outputs.
    work = scratch_path(spark, "labelled-samples")
    columns = [*LABEL_OUTPUT, *W.SUMMARISED]
    W.label_observations(kept, states).select(*columns).write.parquet(work)
    labeled = spark.read.parquet(work)
    labeled.select(*LABEL_OUTPUT).write.mode("overwrite").parquet(f"{out}/label_observations")
    W.period_signal_summary(labeled).write.mode("overwrite").parquet(f"{out}/period_signal_summary")
    W.daily_state_summary(states).write.mode("overwrite").parquet(f"{out}/daily_state_summary")
    return spark.read.parquet(f"{out}/minute_states")


# ---------------------------------------------------------- reference SQL
# DuckDB statements for the UTC-clock sleep chain, written with windows over
# each participant's whole record and unbounded frames: an independent
# formulation of the chunked plan above.

_SLEEP_CTES = _KEPT + """
, sig AS (
  SELECT participant_id, date_trunc('minute', ts) AS minute,
         bool_or(coalesce(bbi > 0, false) OR coalesce(beatsPerMinute > 30, false)) AS wear_raw,
         avg(zeroCrossingCount) AS zc,
         avg(CASE WHEN beatsPerMinute > 30 THEN beatsPerMinute END) AS hr, sum(steps) AS steps
  FROM kept WHERE unixTimestampInMs IS NOT NULL GROUP BY ALL
), span AS (
  SELECT participant_id, min(minute) AS lo, max(minute) AS hi FROM sig GROUP BY ALL
), grid AS (
  SELECT participant_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM span
), dense AS (
  SELECT g.participant_id, g.minute, coalesce(s.wear_raw, false) AS wear_raw, s.zc, s.hr, s.steps
  FROM grid g LEFT JOIN sig s ON s.participant_id = g.participant_id AND s.minute = g.minute
), worn AS (
  SELECT *, avg(CAST(wear_raw AS INTEGER)) OVER (PARTITION BY participant_id ORDER BY minute
              ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) >= 0.5 AS wear,
         CAST(hour(minute) AS INTEGER) AS hour, CAST(minute AS DATE) AS date
  FROM dense
), feat AS (
  SELECT *, CASE WHEN hour >= 20 THEN date + 1 ELSE date END AS monitoring_date,
         hour >= 20 OR hour < 12 AS in_night FROM worn
), cand AS (
  SELECT *, coalesce(wear AND in_night AND zc IS NOT NULL AND zc <= 50
                     AND (hr IS NULL OR hr <= 70), false) AS sleep_raw FROM feat
), smooth AS (
  SELECT *, avg(CAST(sleep_raw AS INTEGER)) OVER (PARTITION BY participant_id, monitoring_date
              ORDER BY minute ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) >= 0.6 AS sleep_smooth
  FROM cand
), idx AS (
  SELECT *, epoch(minute) / 60 AS i FROM smooth
), near AS (
  SELECT *, max(CASE WHEN sleep_smooth THEN i END) OVER (PARTITION BY participant_id, monitoring_date
              ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_true,
         min(CASE WHEN sleep_smooth THEN i END) OVER (PARTITION BY participant_id, monitoring_date
              ORDER BY minute ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_true
  FROM idx
), bridged AS (
  SELECT * EXCLUDE (prev_true, next_true),
         sleep_smooth OR coalesce(next_true - prev_true - 1 <= 10, false) AS sleep_bridge FROM near
), changes AS (
  SELECT *, CASE WHEN sleep_bridge IS DISTINCT FROM lag(sleep_bridge) OVER (
              PARTITION BY participant_id, monitoring_date ORDER BY minute) THEN 1 ELSE 0 END AS ch
  FROM bridged
), runs AS (
  SELECT *, sum(ch) OVER (PARTITION BY participant_id, monitoring_date ORDER BY minute
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sleep_run FROM changes
), lengths AS (
  SELECT *, CASE WHEN sleep_bridge THEN count(*) OVER (
              PARTITION BY participant_id, monitoring_date, sleep_run) ELSE 0 END AS sleep_run_length
  FROM runs
), states AS (
  SELECT *, sleep_bridge AND sleep_run_length >= 20 AS sleep,
         CASE WHEN NOT wear THEN 'nonwear' WHEN sleep_bridge AND sleep_run_length >= 20 THEN 'sleep'
              ELSE 'wake' END AS state
  FROM lengths
), periods AS (
  SELECT *, sum(CASE WHEN state IS DISTINCT FROM prev_state THEN 1 ELSE 0 END) OVER (
              PARTITION BY participant_id ORDER BY minute
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period_id,
         state IS DISTINCT FROM prev_state AS state_change
  FROM (SELECT *, lag(state) OVER (PARTITION BY participant_id ORDER BY minute) AS prev_state
        FROM states)
)"""

MINUTE_SIGNALS_SQL = _SLEEP_CTES + "\nSELECT participant_id, minute, zc, hr, steps FROM sig"

MINUTE_WEAR_SQL = _SLEEP_CTES + "\nSELECT participant_id, minute, wear_raw, wear FROM feat"

MINUTE_FEATURES_SQL = _SLEEP_CTES + """
SELECT participant_id, minute, wear_raw, wear, zc, hr, steps, hour, date, monitoring_date, in_night
FROM feat"""

SLEEP_CANDIDATES_SQL = _SLEEP_CTES + "\nSELECT participant_id, minute, monitoring_date, sleep_raw FROM cand"

SMOOTH_SLEEP_SQL = _SLEEP_CTES + "\nSELECT participant_id, minute, monitoring_date, sleep_smooth FROM smooth"

BRIDGE_GAPS_SQL = _SLEEP_CTES + "\nSELECT participant_id, minute, monitoring_date, sleep_bridge FROM bridged"

KEEP_LONG_RUNS_SQL = _SLEEP_CTES + """
SELECT participant_id, minute, monitoring_date, sleep_run, sleep_run_length, sleep FROM states"""

CLASSIFY_MINUTES_SQL = _SLEEP_CTES + "\nSELECT participant_id, minute, monitoring_date, state FROM states"

ASSIGN_PERIODS_SQL = _SLEEP_CTES + """
SELECT participant_id, minute, state, state_change, period_id FROM periods"""

PERIOD_SUMMARY_SQL = _SLEEP_CTES + """
SELECT participant_id, period_id, min(state) AS state, min(minute) AS period_start,
       max(minute) + INTERVAL 1 MINUTE AS period_end,
       CAST(count(*) AS DOUBLE) AS duration_min, arg_min(monitoring_date, minute) AS monitoring_date,
       count(*) AS n_minutes, count(*) FILTER (WHERE wear) AS wear_minutes,
       avg(hr) AS hr_mean, stddev_samp(hr) AS hr_sd, avg(zc) AS zc_mean, stddev_samp(zc) AS zc_sd,
       coalesce(sum(steps), 0) AS steps_sum
FROM periods GROUP BY participant_id, period_id"""

DAILY_STATE_SUMMARY_SQL = _SLEEP_CTES + """
SELECT participant_id, monitoring_date, state, count(*) AS total_minutes,
       count(*) FILTER (WHERE wear) AS wear_minutes, avg(hr) AS hr_mean, stddev_samp(hr) AS hr_sd,
       avg(zc) AS zc_mean, stddev_samp(zc) AS zc_sd, coalesce(sum(steps), 0) AS steps_sum
FROM periods WHERE state IN ('sleep', 'wake') GROUP BY ALL"""
