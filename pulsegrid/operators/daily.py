"""Daily per-participant metrics.

Two tiers exist.  The *simple* tier summarises each type with no range
filter; the *filtered* tier applies plausibility ranges, derives wear time,
heart-rate variability, stress bands and hourly step profiles.  All daily
tables are keyed by (``participant_id``, ``date``); ``date`` is the UTC date
by default, or the sample's local date with ``clock="local"``.  A NULL
timestamp gives a NULL date, kept as its own group.

Inputs are kept samples with time columns (``add_utc_time``, plus
``add_local_time`` for the local clock).  Every aggregation is a plain
``groupBy`` with partial aggregation before the shuffle; windows are keyed
by participant-day, so no window partition grows with a participant's whole
history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import (MINUTES_PER_DAY, MS_PER_HOUR,
                                         MS_PER_MINUTE, floor_ms, sum0)
from pulsegrid.operators.clean import stress_bands

DAY_KEY = ["participant_id", "date"]

BBI = "garmin-device-bbi"
ENHANCED_BBI = "garmin-device-enhanced-bbi"
HEART_RATE = "garmin-device-heart-rate"
STRESS = "garmin-device-stress"
STEP = "garmin-device-step"
ZERO_CROSSING = "garmin-device-zero-crossing"


def _check_clock(clock: str) -> None:
    if clock not in ("utc", "local"):
        raise ValueError(f"clock must be 'utc' or 'local', not {clock!r}")


def day_of(clock: str = "utc") -> Column:
    """The date column a daily table groups on."""
    _check_clock(clock)
    return F.col("date_utc") if clock == "utc" else F.col("date_local")


def hour_bucket(clock: str = "utc") -> Column:
    """Start of the sample's clock hour.

    UTC: the instant floored to the hour (TIMESTAMP).  Local: the wall clock
    truncated to the hour (TIMESTAMP_NTZ), so the repeated autumn hour is one
    bucket and the skipped spring hour has none.
    """
    _check_clock(clock)
    if clock == "utc":
        return F.timestamp_millis(floor_ms(F.col("unixTimestampInMs"), MS_PER_HOUR))
    # date_trunc would turn the wall clock into an instant of the session's zone.
    return F.expr("cast(to_date(ts_local) AS timestamp_ntz) + make_dt_interval(0, hour(ts_local))")


# ---------------------------------------------------------------- simple tier

def simple_daily_steps(step: DataFrame, clock: str = "utc") -> DataFrame:
    """Unfiltered step totals: summed steps (0 if none), max day total, rows."""
    return (step.groupBy("participant_id", day_of(clock).alias("date"))
                .agg(sum0("steps").alias("steps_sum_24hr"),
                     F.max("totalSteps").alias("steps_max_total_24hr"),
                     F.count(F.lit(1)).alias("n_rows_step")))


def simple_daily_hr(hr: DataFrame, clock: str = "utc") -> DataFrame:
    """Unfiltered heart rate over non-NULL rates (0 counts)."""
    return (hr.filter(F.col("beatsPerMinute").isNotNull())
              .groupBy("participant_id", day_of(clock).alias("date"))
              .agg(F.avg("beatsPerMinute").alias("hr_mean_24hr"),
                   F.min("beatsPerMinute").alias("hr_min_24hr"),
                   F.max("beatsPerMinute").alias("hr_max_24hr"),
                   F.count(F.lit(1)).alias("n_rows_hr")))


def simple_daily_stress(stress: DataFrame, clock: str = "utc") -> DataFrame:
    """Unfiltered stress over non-NULL levels, device codes -1 and -2 included."""
    return (stress.filter(F.col("stressLevel").isNotNull())
                  .groupBy("participant_id", day_of(clock).alias("date"))
                  .agg(F.avg("stressLevel").alias("stress_mean_24hr"),
                       F.max("stressLevel").alias("stress_max_24hr"),
                       F.count(F.lit(1)).alias("n_rows_stress")))


def daily_bbi_check(enhanced_bbi: DataFrame, clock: str = "utc") -> DataFrame:
    """Enhanced-BBI rows, non-missing beats, mean and sample sd (no range filter)."""
    return (enhanced_bbi.groupBy("participant_id", day_of(clock).alias("date"))
                        .agg(F.count(F.lit(1)).alias("n_rows_bbi"),
                             F.count("bbi").alias("n_nonmissing_bbi"),
                             F.avg("bbi").alias("mean_bbi_24hr"),
                             F.stddev_samp("bbi").alias("sd_bbi_24hr")))


SIMPLE_DAILY_COLUMNS = [
    "participant_id", "date",
    "steps_sum_24hr", "steps_max_total_24hr", "n_rows_step",
    "hr_mean_24hr", "hr_min_24hr", "hr_max_24hr", "n_rows_hr",
    "stress_mean_24hr", "stress_max_24hr", "n_rows_stress",
    "n_rows_bbi", "n_nonmissing_bbi", "mean_bbi_24hr", "sd_bbi_24hr",
]


# ------------------------------------------------------------- filtered tier

def wear_intervals(bbi: DataFrame, cap_min: float = 5.0, clock: str = "utc") -> DataFrame:
    """Wear time credited by each BBI sample (NULL beats included).

    ``next_ts`` is the participant's next sample in time, across midnight.
    The look-ahead runs inside UTC-day partitions; a day's last sample takes
    the first instant of the participant's next observed day from a small
    per-day table.  So no window holds more than one participant-day.
    """
    ms = F.col("unixTimestampInMs")
    in_day = Window.partitionBy("participant_id", "date_utc").orderBy("unixTimestampInMs")
    firsts = (bbi.filter(ms.isNotNull())
                 .groupBy("participant_id", "date_utc")
                 .agg(F.min("unixTimestampInMs").alias("_first_ms")))
    next_day = Window.partitionBy("participant_id").orderBy("date_utc")
    next_firsts = firsts.select(
        "participant_id", "date_utc",
        F.lead("_first_ms").over(next_day).alias("_next_day_ms"))
    with_lead = bbi.withColumn("_next_in_day", F.lead("unixTimestampInMs").over(in_day))
    joined = with_lead.join(next_firsts, ["participant_id", "date_utc"], "left")
    next_ms = F.when(ms.isNotNull(), F.coalesce("_next_in_day", "_next_day_ms"))
    gap = (next_ms - ms) / MS_PER_MINUTE
    diff = F.when(gap.isNull() | (gap < 0), F.lit(0.0)).otherwise(F.least(gap, F.lit(float(cap_min))))
    return (joined
            .withColumn("_next_ms", next_ms)
            .select("participant_id", "unixTimestampInMs", day_of(clock).alias("date"),
                    F.col("bbi").isNotNull().alias("worn"),
                    F.timestamp_millis("_next_ms").alias("next_ts"),
                    diff.cast("double").alias("diff_min"))
            .withColumn("wear_min", F.when(F.col("worn"), F.col("diff_min")).otherwise(F.lit(0.0))))


def daily_adherence(intervals: DataFrame) -> DataFrame:
    """Worn minutes per participant-day and their share of 1,440 minutes.

    A gap across midnight counts for the day it starts in.  The minutes are
    not clamped; the percentage is clamped to 0-100.
    """
    minutes = F.col("adherence_weartime_24hr")
    return (intervals.groupBy(*DAY_KEY)
                     .agg(F.sum("wear_min").alias("adherence_weartime_24hr"))
                     .withColumn("adherence_weartimepc_24hr",
                                 F.least(F.greatest(minutes / MINUTES_PER_DAY * 100, F.lit(0.0)),
                                         F.lit(100.0))))


def bbi_differences(plausible_bbi: DataFrame, threshold_ms: float = 50.0,
                    clock: str = "utc") -> DataFrame:
    """Successive differences of plausible beats within each participant-day.

    The first beat of a day has a NULL difference and a 0 flag; differences
    span dropped beats and time gaps.
    """
    df = plausible_bbi.withColumn("date", day_of(clock))
    w = Window.partitionBy("participant_id", "date").orderBy("unixTimestampInMs")
    diff = F.col("bbi") - F.lag("bbi").over(w)
    return (df.select("participant_id", "unixTimestampInMs", "date", "bbi",
                      diff.alias("bbi_diff"))
              .withColumn("bbi_diff_sq", F.col("bbi_diff") * F.col("bbi_diff"))
              .withColumn("rr50_flag",
                          F.coalesce((F.abs("bbi_diff") > threshold_ms).cast("int"), F.lit(0))))


def hrv_aggregates(suffix: str = "_24hr") -> list[Column]:
    """SDRR, RMSSD, RR50 and pRR50 over rows of :func:`bbi_differences`."""
    rr50 = F.coalesce(F.sum("rr50_flag"), F.lit(0)).cast("long")
    n_diff = F.count("bbi_diff")
    return [
        F.count(F.lit(1)).alias("n_bbi"),
        n_diff.alias("n_bbi_diff"),
        F.stddev_samp("bbi").alias(f"hrv_sdrr{suffix}"),
        F.sqrt(F.avg("bbi_diff_sq")).alias(f"hrv_rmssd{suffix}"),
        rr50.alias(f"hrv_rr50{suffix}"),
        F.when(n_diff > 0, rr50 / n_diff).alias(f"hrv_prr50{suffix}"),
    ]


def daily_hrv(differences: DataFrame) -> DataFrame:
    """Daily heart-rate variability from :func:`bbi_differences`."""
    return differences.groupBy(*DAY_KEY).agg(*hrv_aggregates())


def daily_stress(plausible_stress: DataFrame, clock: str = "utc") -> DataFrame:
    """Filtered stress statistics and band shares (percent of valid samples)."""
    banded = stress_bands(plausible_stress)
    level = F.col("stressLevel")
    return (banded.groupBy("participant_id", day_of(clock).alias("date"))
                  .agg(F.count(F.lit(1)).alias("n_stress"),
                       F.avg(level).alias("stress_mean_24hr"),
                       F.min(level).alias("stress_min_24hr"),
                       F.max(level).alias("stress_max_24hr"),
                       F.stddev_samp(level).alias("stress_sd_24hr"),
                       (F.avg("stress_rest_flag") * 100).alias("stress_rest_24hr"),
                       (F.avg("stress_low_flag") * 100).alias("stress_low_24hr"),
                       (F.avg("stress_medium_flag") * 100).alias("stress_medium_24hr"),
                       (F.avg("stress_high_flag") * 100).alias("stress_high_24hr")))


def hourly_steps(step: DataFrame, threshold: float = 100.0, clock: str = "utc") -> DataFrame:
    """Steps per participant and clock hour, for hours that have rows.

    Besides ``hourly_steps`` and ``over_100_flag`` the result carries the
    hour's row count and maximum day total, so the daily step table needs no
    second pass over the samples.
    """
    bucketed = step.withColumn("hour_start", hour_bucket(clock))
    hourly = (bucketed.groupBy("participant_id", "hour_start")
                      .agg(sum0("steps").alias("hourly_steps"),
                           F.max("totalSteps").alias("_max_total"),
                           F.count(F.lit(1)).alias("_n_rows")))
    if clock == "utc":
        date = F.date_from_unix_date(
            F.floor(F.unix_millis("hour_start") / 86_400_000).cast("int"))
    else:
        date = F.to_date("hour_start")
    return (hourly.withColumn("date", date)
                  .withColumn("over_100_flag", (F.col("hourly_steps") > threshold).cast("int")))


def _step_profile_aggregates() -> list[Column]:
    h = F.col("hourly_steps")
    return [
        F.min(h).alias("steps_minhourlysteps_24hr"),
        F.max(h).alias("steps_maxhourlysteps_24hr"),
        F.avg(h).alias("steps_meanhourlysteps_24hr"),
        F.stddev_samp(h).alias("steps_sdhourlysteps_24hr"),
        (F.avg("over_100_flag") * 100).alias("steps_pcstepsover100_24hr"),
        F.count(F.lit(1)).alias("n_hours_with_data"),
    ]


def daily_step_profile(hourly: DataFrame) -> DataFrame:
    """Daily min, max, mean and sd of hourly totals, and share of hours over 100."""
    return hourly.groupBy(*DAY_KEY).agg(*_step_profile_aggregates())


def daily_step_totals(step: DataFrame, clock: str = "utc") -> DataFrame:
    """Device day total (max), summed epoch steps (0 if none) and rows."""
    return (step.groupBy("participant_id", day_of(clock).alias("date"))
                .agg(F.max("totalSteps").alias("steps_totalsteps_24hr"),
                     sum0("steps").alias("steps_sumsteps_24hr"),
                     F.count(F.lit(1)).alias("n_rows_steps")))


STEP_TOTAL_COLUMNS = ["steps_totalsteps_24hr", "steps_sumsteps_24hr", "n_rows_steps"]
STEP_PROFILE_COLUMNS = ["steps_minhourlysteps_24hr", "steps_maxhourlysteps_24hr",
                        "steps_meanhourlysteps_24hr", "steps_sdhourlysteps_24hr",
                        "steps_pcstepsover100_24hr", "n_hours_with_data"]


def daily_steps(hourly: DataFrame) -> DataFrame:
    """Totals and hourly profile side by side, from one pass over the hours.

    Totals and profile share their keys, so instead of joining two daily
    tables the hour rows carry the row count and day-total maximum.
    """
    return (hourly.groupBy(*DAY_KEY)
                  .agg(F.max("_max_total").alias("steps_totalsteps_24hr"),
                       sum0("hourly_steps").alias("steps_sumsteps_24hr"),
                       F.sum("_n_rows").cast("long").alias("n_rows_steps"),
                       *_step_profile_aggregates())
                  .select(*DAY_KEY, *STEP_TOTAL_COLUMNS, *STEP_PROFILE_COLUMNS))


def daily_hr(plausible_hr: DataFrame, clock: str = "utc") -> DataFrame:
    """Filtered heart rate: count, mean, min, max and sample sd."""
    bpm = F.col("beatsPerMinute")
    return (plausible_hr.groupBy("participant_id", day_of(clock).alias("date"))
                        .agg(F.count(F.lit(1)).alias("n_hr"),
                             F.avg(bpm).alias("hr_mean_24hr"),
                             F.min(bpm).alias("hr_min_24hr"),
                             F.max(bpm).alias("hr_max_24hr"),
                             F.stddev_samp(bpm).alias("hr_sd_24hr")))


COMBINED_DAILY_COLUMNS = [
    "participant_id", "date",
    "adherence_weartime_24hr", "adherence_weartimepc_24hr",
    "n_bbi", "n_bbi_diff", "hrv_sdrr_24hr", "hrv_rmssd_24hr", "hrv_rr50_24hr", "hrv_prr50_24hr",
    "n_stress", "stress_mean_24hr", "stress_min_24hr", "stress_max_24hr", "stress_sd_24hr",
    "stress_rest_24hr", "stress_low_24hr", "stress_medium_24hr", "stress_high_24hr",
    *STEP_PROFILE_COLUMNS, *STEP_TOTAL_COLUMNS,
    "n_hr", "hr_mean_24hr", "hr_min_24hr", "hr_max_24hr", "hr_sd_24hr",
]


# --------------------------------------------------------------------- joins

def outer_combine(tables: list[DataFrame], key: list[str] = DAY_KEY,
                  columns: list[str] | None = None) -> DataFrame:
    """Full outer join on ``key`` of tables that are each unique on it.

    NULL key values match each other.  Written as a union followed by one
    grouped ``max`` per column: every key has at most one non-NULL value per
    column, so this equals the join fold but costs a single, partially
    aggregated shuffle of daily rows instead of one sort-merge join per table.
    Columns of a table that lacks the key stay NULL, counts too.
    """
    tables = [t for t in tables if t is not None]
    if not tables:
        raise ValueError("nothing to combine: no daily table exists")
    value_cols: list[str] = []
    for t in tables:
        value_cols += [c for c in t.columns if c not in key and c not in value_cols]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    combined = stacked.groupBy(*key).agg(*[F.max(c).alias(c) for c in value_cols])
    return combined.select(*(columns or key + value_cols))


def combine_simple_daily(*tables: DataFrame) -> DataFrame:
    """The unfiltered daily parts of whichever types exist, joined by day."""
    present = [t for t in tables if t is not None]
    cols = [c for c in SIMPLE_DAILY_COLUMNS
            if c in DAY_KEY or any(c in t.columns for t in present)]
    return outer_combine(present, columns=cols)


def combine_daily(*tables: DataFrame) -> DataFrame:
    """The filtered daily parts (adherence, HRV, stress, steps, heart rate)."""
    present = [t for t in tables if t is not None]
    cols = [c for c in COMBINED_DAILY_COLUMNS
            if c in DAY_KEY or any(c in t.columns for t in present)]
    return outer_combine(present, columns=cols)


def duplicate_days(daily: DataFrame, key: list[str] = DAY_KEY) -> DataFrame:
    """Keys on more than one row, with their row count; NULL dates are one value."""
    return (daily.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
                 .filter(F.col("n_rows") > 1))


def valid_day_rows(daily: DataFrame, min_pct: float = 70.0) -> DataFrame:
    """Rows whose wear percentage is at least ``min_pct`` (NULL is not valid)."""
    return daily.filter(F.col("adherence_weartimepc_24hr") >= min_pct)
