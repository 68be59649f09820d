"""Minute-level sleep, wake and non-wear classification.

The pipeline, per participant:

1. aggregate kept samples to minutes (raw wear, movement, heart rate, steps);
2. densify to every minute from the first to the last observed one;
3. smooth wear over a centred 11-minute window;
4. mark candidate sleep minutes in the night window, smooth them over a
   centred 5-minute window, bridge short wake gaps and keep long runs;
5. classify each minute and number the maximal runs of one state.

Scale: a participant's history is never one window partition.  The grid is
cut into *chunks*, one per UTC monitoring day (20:00 to 20:00 UTC).  The
participant-wide 11-minute smoothing reads its neighbours through five halo
minutes copied from each adjacent chunk, and period numbers are a per-chunk
running count plus an offset carried over a small per-chunk table.  Every
window therefore holds at most 1,440 rows plus halos, whatever the length of
a study or the share of rows one participant holds.  On the UTC clock the
night windows use the same chunks, so steps 3-5 share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import (MINUTES_PER_DAY, MS_PER_DAY,
                                         MS_PER_HOUR, MS_PER_MINUTE, sum0)
from pulsegrid.functions.zones import local_wall_clock, trimmed_zone, usable_zone
from pulsegrid.operators.dedupe import with_minute

PID = "participant_id"
NIGHT_START_HOUR = 20
NIGHT_END_HOUR = 12
# Chunks start at the night boundary, so a UTC chunk is a UTC monitoring day.
CHUNK_SHIFT_MS = (24 - NIGHT_START_HOUR) * MS_PER_HOUR


def chunk_of(minute_ms: Column) -> Column:
    """Chunk number (days since epoch) of a UTC minute: its UTC monitoring day."""
    return F.floor((minute_ms + CHUNK_SHIFT_MS) / MS_PER_DAY).cast("int")


def chunk_start_ms(chunk: Column) -> Column:
    return chunk.cast("long") * MS_PER_DAY - CHUNK_SHIFT_MS


# ------------------------------------------------------------ minute signals

def minute_signals(kept: DataFrame, spark: SparkSession | None = None,
                   with_zone: bool = False) -> DataFrame:
    """Per participant-minute wear, movement, heart rate and steps.

    ``wear_raw``: some sample has ``bbi > 0`` or ``beatsPerMinute > 30``.
    ``zc``: mean zero crossings; ``hr``: mean of rates over 30; ``steps``:
    sum.  Each signal is NULL when the minute has no such value.  With
    ``with_zone`` the minute also carries ``zone``, the valid IANA zone of
    its latest sample that has one.  Samples without a timestamp are left
    out.  One grouped aggregation, without a shuffle if ``kept`` is dealt out by minute.
    """
    ms = F.col("unixTimestampInMs")
    rows = with_minute(kept).filter(ms.isNotNull() & F.col(PID).isNotNull())
    bpm, bbi = F.col("beatsPerMinute"), F.col("bbi")
    worn = F.coalesce(bbi > 0, F.lit(False)) | F.coalesce(bpm > 30, F.lit(False))
    aggs = [F.bool_or(worn).alias("wear_raw"),
            F.avg("zeroCrossingCount").alias("zc"),
            F.avg(F.when(bpm > 30, bpm)).alias("hr"),
            F.sum("steps").alias("steps")]
    if with_zone:
        if spark is None:
            raise ValueError("a session is needed to validate zones")
        zone = usable_zone(spark, trimmed_zone(F.col("timezone")))
        rows = rows.withColumn("_zone", zone)
        # The data type decides between samples of the same time.
        latest = F.when(F.col("_zone").isNotNull(), F.struct(ms, "data_type"))
        aggs.append(F.max_by("_zone", latest).alias("zone"))
    return rows.groupBy(PID, "minute_ms").agg(*aggs)


def minute_grid(signals: DataFrame) -> DataFrame:
    """Every minute of each participant from its first to its last minute.

    Built by chunk: the per-participant span (one row each) becomes one row
    per chunk, which is repartitioned before the minutes are exploded, so no
    array exceeds 1,440 entries and the generated rows spread over tasks.
    """
    span = signals.groupBy(PID).agg(F.min("minute_ms").alias("lo"), F.max("minute_ms").alias("hi"))
    chunks = (span.withColumn("chunk", F.explode(F.sequence(chunk_of(F.col("lo")),
                                                            chunk_of(F.col("hi")))))
                  .withColumn("c_lo", F.greatest("lo", chunk_start_ms(F.col("chunk"))))
                  .withColumn("c_hi", F.least("hi", chunk_start_ms(F.col("chunk") + 1) - MS_PER_MINUTE))
                  .repartition(PID, "chunk"))
    return chunks.select(PID, "chunk", F.explode(F.sequence("c_lo", "c_hi", F.lit(MS_PER_MINUTE)))
                         .alias("minute_ms"))


def densify_minutes(signals: DataFrame) -> DataFrame:
    """The dense grid with each minute's signals; filled minutes are not worn.

    Spark takes the grid for as small as the spans it is made from, and would
    broadcast it; the merge join keeps both sides distributed.
    """
    grid = minute_grid(signals)
    joined = grid.join(signals.hint("merge"), [PID, "minute_ms"], "left")
    return joined.withColumn("wear_raw", F.coalesce("wear_raw", F.lit(False)))


def _with_halo(grid: DataFrame, width: int) -> DataFrame:
    """Grid rows plus copies of each chunk's edge minutes in the adjacent chunks.

    One pass: every row explodes into its own chunk and, for the first and
    last ``width`` minutes of a chunk, into the neighbouring chunk as a halo
    row.  No branch of the plan is computed twice.
    """
    pos = ((F.col("minute_ms") - chunk_start_ms(F.col("chunk"))) / MS_PER_MINUTE).cast("int")
    chunk = F.col("chunk")
    targets = F.array(
        F.struct(chunk.alias("c"), F.lit(False).alias("h")),
        F.when(pos >= MINUTES_PER_DAY - width, F.struct((chunk + 1).alias("c"), F.lit(True).alias("h"))),
        F.when(pos < width, F.struct((chunk - 1).alias("c"), F.lit(True).alias("h"))))
    exploded = grid.withColumn("_t", F.explode(F.filter(targets, lambda t: t.isNotNull())))
    return (exploded.withColumn("chunk", F.col("_t.c")).withColumn("_halo", F.col("_t.h"))
                    .drop("_t"))


def smooth_wear(grid: DataFrame, half: int = 5, share: float = 0.5) -> DataFrame:
    """``wear``: the centred (2*half+1)-minute mean of ``wear_raw`` is >= share.

    The frame shrinks at the participant's first and last minutes.  Halo
    minutes let the frame cross chunk boundaries without a window over the
    participant's whole history.
    """
    extended = _with_halo(grid, half)
    w = Window.partitionBy(PID, "chunk").orderBy("minute_ms").rowsBetween(-half, half)
    smoothed = extended.withColumn(
        "wear", F.avg(F.col("wear_raw").cast("int")).over(w) >= share)
    return smoothed.filter(~F.col("_halo")).drop("_halo")


def carry_zone(grid: DataFrame) -> DataFrame:
    """``zone``: the latest valid zone at or before each minute, UTC before any.

    A running ``last(ignorenulls)`` inside each chunk, seeded with the last
    zone of the earlier chunks from a per-chunk table.
    """
    in_chunk = Window.partitionBy(PID, "chunk").orderBy("minute_ms").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Chunks without any zone still need the seed from before them.
    per_chunk = grid.groupBy(PID, "chunk").agg(
        F.max_by("zone", F.when(F.col("zone").isNotNull(), F.col("minute_ms"))).alias("_last_zone"))
    earlier = Window.partitionBy(PID).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    seeded = (per_chunk.withColumn("_seed", F.last("_last_zone", ignorenulls=True).over(earlier))
                       .select(PID, "chunk", "_seed"))
    carried = grid.withColumn("_run", F.last("zone", ignorenulls=True).over(in_chunk))
    return (carried.join(seeded, [PID, "chunk"], "left")
                   .withColumn("zone", F.coalesce("_run", "_seed"))
                   .drop("_run", "_seed"))


def assign_night(grid: DataFrame, clock: str = "utc", start: int = NIGHT_START_HOUR,
                 end: int = NIGHT_END_HOUR) -> DataFrame:
    """``hour``, ``date``, ``monitoring_date`` and ``in_night`` of each minute.

    The monitoring date is the next day from ``start`` o'clock on; the night
    window is hour >= ``start`` or hour < ``end``.  On the local clock the
    hour and date come from the minute's carried zone.
    """
    m = F.col("minute_ms")
    if clock == "utc":
        hour = F.pmod(F.floor(m / MS_PER_HOUR), F.lit(24)).cast("int")
        date = F.date_from_unix_date(F.floor(m / MS_PER_DAY).cast("int"))
    elif clock == "local":
        wall = local_wall_clock(m, F.col("zone"))
        hour = F.hour(wall)
        date = F.to_date(wall)
    else:
        raise ValueError(f"clock must be 'utc' or 'local', not {clock!r}")
    return (grid.withColumn("hour", hour).withColumn("date", date)
                .withColumn("monitoring_date",
                            F.when(F.col("hour") >= start, F.date_add("date", 1))
                             .otherwise(F.col("date")))
                .withColumn("in_night", (F.col("hour") >= start) | (F.col("hour") < end)))


def sleep_candidates(grid: DataFrame, zc_max: float = 50.0, hr_max: float = 70.0) -> DataFrame:
    """``sleep_raw``: worn, in the night, low movement, low or absent heart rate."""
    zc, hr = F.col("zc"), F.col("hr")
    cond = (F.col("wear") & F.col("in_night") & zc.isNotNull() & (zc <= zc_max)
            & (hr.isNull() | (hr <= hr_max)))
    return grid.withColumn("sleep_raw", F.coalesce(cond, F.lit(False)))


def _night_window() -> Window:
    return Window.partitionBy(PID, "monitoring_date").orderBy("minute_ms")


def smooth_sleep(grid: DataFrame, half: int = 2, share: float = 0.6) -> DataFrame:
    """``sleep_smooth``: centred (2*half+1)-minute mean of ``sleep_raw`` >= share."""
    w = _night_window().rowsBetween(-half, half)
    return grid.withColumn("sleep_smooth",
                           F.avg(F.col("sleep_raw").cast("int")).over(w) >= share)


def bridge_gaps(grid: DataFrame, max_gap: int = 10, column: str = "sleep_smooth",
                out: str = "sleep_bridge") -> DataFrame:
    """False runs of at most ``max_gap`` minutes between two true runs become true.

    For each false minute the nearest true minute before and after it in the
    night are found with frames bounded by ``max_gap + 1`` rows, so the cost
    per row is constant.  The run between them is bridged when it is at most
    ``max_gap`` long.  Leading and trailing false runs have no partner and
    stay false.  Runs are judged on the input, so applying it twice changes
    nothing.
    """
    w = _night_window()
    idx = F.col("minute_ms") / MS_PER_MINUTE
    true_idx = F.when(F.col(column), idx)
    prev_true = F.last(true_idx, ignorenulls=True).over(w.rowsBetween(-(max_gap + 1), -1))
    next_true = F.first(true_idx, ignorenulls=True).over(w.rowsBetween(1, max_gap + 1))
    bridged = F.col(column) | F.coalesce((next_true - prev_true - 1) <= max_gap, F.lit(False))
    return grid.withColumn(out, bridged)


def keep_long_runs(grid: DataFrame, min_run: int = 20, column: str = "sleep_bridge") -> DataFrame:
    """Number runs in the night; ``sleep`` keeps true runs of >= ``min_run`` minutes."""
    w = _night_window()
    change = F.coalesce(F.col(column) != F.lag(column).over(w), F.lit(True)).cast("long")
    numbered = grid.withColumn(
        "sleep_run", F.sum(change).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    run = Window.partitionBy(PID, "monitoring_date", "sleep_run")
    length = F.when(F.col(column), F.count(F.lit(1)).over(run)).otherwise(F.lit(0)).cast("long")
    return (numbered.withColumn("sleep_run_length", length)
                    .withColumn("sleep", F.col(column) & (F.col("sleep_run_length") >= min_run)))


def classify_minutes(grid: DataFrame) -> DataFrame:
    """``state``: nonwear if not worn, else sleep if ``sleep``, else wake."""
    return grid.withColumn("state", F.when(~F.col("wear"), F.lit("nonwear"))
                                     .when(F.col("sleep"), F.lit("sleep"))
                                     .otherwise(F.lit("wake")))


def assign_periods(grid: DataFrame) -> DataFrame:
    """``state_change`` and ``period_id``: maximal runs of one state, from 1.

    Numbering runs over the participant's whole record, without restarting
    at night boundaries.  Inside each chunk a running count of changes is
    taken; a per-chunk table (one row per participant-chunk) supplies the
    state at the end of the previous chunk and the count of earlier changes.
    """
    w = Window.partitionBy(PID, "chunk").orderBy("minute_ms")
    prev = F.lag("state").over(w)
    local = grid.withColumn("_prev", prev)
    per_chunk = (local.groupBy(PID, "chunk")
                      .agg(F.min_by("state", "minute_ms").alias("_first_state"),
                           F.max_by("state", "minute_ms").alias("_last_state"),
                           F.count_if(F.col("_prev").isNotNull()
                                      & (F.col("_prev") != F.col("state"))).alias("_inner")))
    chunks = Window.partitionBy(PID).orderBy("chunk")
    before = F.lag("_last_state").over(chunks)
    offsets = (per_chunk.withColumn("_opens", F.coalesce(before != F.col("_first_state"), F.lit(True)))
                        .withColumn("_n", F.col("_inner") + F.col("_opens").cast("long"))
                        .withColumn("_offset", F.coalesce(
                            F.sum("_n").over(chunks.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)))
                        .select(PID, "chunk", "_opens", "_offset"))
    joined = local.join(offsets, [PID, "chunk"], "left")
    change = F.when(F.col("_prev").isNull(), F.col("_opens")).otherwise(F.col("_prev") != F.col("state"))
    running = F.sum(F.col("state_change").cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (joined.withColumn("state_change", change)
                  .withColumn("period_id", (F.col("_offset") + running).cast("long"))
                  .drop("_prev", "_opens", "_offset"))


def _stored(df: DataFrame, spark: SparkSession | None) -> DataFrame:
    """``df`` from the session's checkpoint folder, where one is configured."""
    if spark is not None and spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def worn_minutes(kept: DataFrame, spark: SparkSession | None = None, clock: str = "utc",
                 wear_half: int = 5, wear_share: float = 0.5) -> DataFrame:
    """The dense grid with signals, smoothed wear and each minute's hour, date and night.

    The minute signals feed both the grid's span and the grid itself, so
    they are stored; the samples are then deduplicated and aggregated once.
    """
    signals = _stored(minute_signals(kept, spark, with_zone=(clock == "local")), spark)
    grid = smooth_wear(densify_minutes(signals), wear_half, wear_share)
    if clock == "local":
        grid = carry_zone(grid)
    return assign_night(grid, clock)


def classified_minutes(kept: DataFrame, spark: SparkSession | None = None, clock: str = "utc",
                       wear_half: int = 5, wear_share: float = 0.5,
                       zc_max: float = 50.0, hr_max: float = 70.0,
                       sleep_half: int = 2, sleep_share: float = 0.6,
                       max_gap: int = 10, min_run: int = 20) -> DataFrame:
    """:func:`worn_minutes` with every sleep step and each minute's state."""
    grid = worn_minutes(kept, spark, clock, wear_half, wear_share)
    grid = sleep_candidates(grid, zc_max, hr_max)
    grid = smooth_sleep(grid, sleep_half, sleep_share)
    grid = bridge_gaps(grid, max_gap)
    grid = keep_long_runs(grid, min_run)
    return classify_minutes(grid)


def minute_states(kept: DataFrame, spark: SparkSession | None = None, clock: str = "utc",
                  **limits) -> DataFrame:
    """The whole minute table: :func:`classified_minutes` with numbered periods.

    Period numbers read the minutes twice; stored, their windows run once.
    """
    grid = _stored(classified_minutes(kept, spark, clock, **limits), spark)
    return assign_periods(grid).withColumn("minute", F.timestamp_millis("minute_ms"))


# ------------------------------------------------------------------ summaries

def _signal_stats(prefix_hr: str = "hr", prefix_zc: str = "zc") -> list[Column]:
    return [F.avg("hr").alias(f"{prefix_hr}_mean"), F.stddev_samp("hr").alias(f"{prefix_hr}_sd"),
            F.avg("zc").alias(f"{prefix_zc}_mean"), F.stddev_samp("zc").alias(f"{prefix_zc}_sd"),
            sum0("steps").alias("steps_sum")]


def period_summary(states: DataFrame, local: bool = False) -> DataFrame:
    """One row per period: bounds, duration, night, wear and minute statistics.

    With ``local``, for states on the local clock, both bounds are also given
    as wall-clock times, each in the zone of its own minute.  The duration
    counts elapsed minutes, whatever the clocks did.
    """
    zones, walls = [], []
    if local:
        zones = [F.min_by("zone", "minute_ms").alias("_zone_lo"), F.max_by("zone", "minute_ms").alias("_zone_hi")]
        walls = [local_wall_clock(F.col("_lo"), F.col("_zone_lo")).alias("period_start_local"),
                 local_wall_clock(F.col("_hi") + MS_PER_MINUTE, F.col("_zone_hi")).alias("period_end_local")]
    return (states.groupBy(PID, "period_id")
                  .agg(*zones, F.min_by("state", "minute_ms").alias("state"),
                       F.min("minute_ms").alias("_lo"), F.max("minute_ms").alias("_hi"),
                       F.min_by("monitoring_date", "minute_ms").alias("monitoring_date"),
                       F.count(F.lit(1)).alias("n_minutes"),
                       F.count_if(F.col("wear")).cast("long").alias("wear_minutes"),
                       *_signal_stats())
                  .select(PID, "period_id", "state",
                          F.timestamp_millis("_lo").alias("period_start"),
                          F.timestamp_millis(F.col("_hi") + MS_PER_MINUTE).alias("period_end"),
                          *walls,
                          ((F.col("_hi") + MS_PER_MINUTE - F.col("_lo")) / MS_PER_MINUTE)
                          .cast("double").alias("duration_min"),
                          "monitoring_date", "n_minutes", "wear_minutes",
                          "hr_mean", "hr_sd", "zc_mean", "zc_sd", "steps_sum"))


def sleep_wake_periods(periods: DataFrame) -> DataFrame:
    """Periods without non-wear; period numbers keep their holes."""
    return periods.filter(F.col("state").isin("sleep", "wake"))


LABEL_COLUMNS = ["monitoring_date", "wear_raw", "wear", "sleep_raw", "sleep_smooth",
                 "sleep_bridge", "sleep_run_length", "sleep", "state", "period_id"]


def label_observations(kept: DataFrame, states: DataFrame) -> DataFrame:
    """Every kept sample with its minute's labels; the row count is unchanged.

    A left equi-join on (participant, minute); both sides hash on that key,
    so a participant with many samples spreads over all partitions.  Stored
    minutes compress so well that Spark would take them for small and broadcast them.
    """
    samples = with_minute(kept)
    labels = states.select(PID, "minute_ms", *LABEL_COLUMNS).hint("merge")
    return (samples.join(labels, [PID, "minute_ms"], "left")
                   .withColumn("minute", F.timestamp_millis("minute_ms")))


# Measures of a sample that the next summary reads.
SUMMARISED = ["bbi", "beatsPerMinute", "stressLevel", "steps", "zeroCrossingCount"]


def period_signal_summary(labeled: DataFrame) -> DataFrame:
    """Sample statistics per sleep or wake period and monitoring date."""
    ms = F.col("unixTimestampInMs")
    return (labeled.filter(F.col("state").isin("sleep", "wake"))
                   .groupBy(PID, "monitoring_date", "period_id", "state")
                   .agg(F.timestamp_millis(F.min(ms)).alias("period_start"),
                        F.timestamp_millis(F.max(ms)).alias("period_end"),
                        F.count(F.lit(1)).alias("n_rows"),
                        F.avg("bbi").alias("bbi_mean"), F.stddev_samp("bbi").alias("bbi_sd"),
                        F.avg("beatsPerMinute").alias("hr_mean"),
                        F.stddev_samp("beatsPerMinute").alias("hr_sd"),
                        F.avg("stressLevel").alias("stress_mean"),
                        F.stddev_samp("stressLevel").alias("stress_sd"),
                        sum0("steps").alias("steps_sum"),
                        F.avg("zeroCrossingCount").alias("zeroCrossing_mean")))


def night_summary(states: DataFrame) -> DataFrame:
    """Sleep, wake and non-wear minutes of each night, and when sleep began and ended.

    ``states`` are on the local clock.  Onset and end are wall-clock times in
    the zones of the first and last sleep minute; the span between them and
    the wake minutes inside it (``waso_min``) are elapsed minutes.  A night
    without sleep has NULL from the onset on.  The window and the grouping
    share one shuffle of at most a day's minutes a group.
    """
    asleep, ms = F.col("state") == "sleep", F.col("minute_ms")
    night = Window.partitionBy(PID, "monitoring_date")
    rows = (states.withColumn("_on", F.min(F.when(asleep, ms)).over(night))
                  .withColumn("_off", F.max(F.when(asleep, ms)).over(night)))
    minutes = lambda cond: F.count_if(cond).cast("long")
    wall = lambda at: F.max(F.when(ms == F.col(at), F.col("zone")))
    return (rows.groupBy(PID, "monitoring_date")
                .agg(F.count(F.lit(1)).alias("n_minutes"),
                     *[minutes(F.col("state") == s).alias(f"{s}_minutes") for s in ("sleep", "wake", "nonwear")],
                     F.min("_on").alias("_on"), F.max("_off").alias("_off"),
                     wall("_on").alias("_zone_on"), wall("_off").alias("_zone_off"),
                     minutes((F.col("state") == "wake") & (ms > F.col("_on")) & (ms < F.col("_off"))).alias("_waso"),
                     F.avg(F.when(asleep, F.col("hr"))).alias("sleep_hr_mean"),
                     F.avg(F.when(asleep, F.col("zc"))).alias("sleep_zc_mean"))
                .select(PID, "monitoring_date", "n_minutes", "sleep_minutes", "wake_minutes", "nonwear_minutes",
                        local_wall_clock(F.col("_on"), F.col("_zone_on")).alias("sleep_onset_local"),
                        local_wall_clock(F.col("_off") + MS_PER_MINUTE, F.col("_zone_off")).alias("sleep_end_local"),
                        ((F.col("_off") + MS_PER_MINUTE - F.col("_on")) / MS_PER_MINUTE).cast("double").alias("sleep_span_min"),
                        F.when(F.col("_on").isNotNull(), F.col("_waso")).alias("waso_min"),
                        "sleep_hr_mean", "sleep_zc_mean"))


def daily_state_summary(states: DataFrame) -> DataFrame:
    """Sleep and wake minutes per participant and night, with minute statistics."""
    return (states.filter(F.col("state").isin("sleep", "wake"))
                  .groupBy(PID, "monitoring_date", "state")
                  .agg(F.count(F.lit(1)).alias("total_minutes"),
                       F.count_if(F.col("wear")).cast("long").alias("wear_minutes"),
                       *_signal_stats()))
