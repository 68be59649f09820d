"""Data-quality and cohort tables: counts, coverage, report figures.

Distinct counts are taken in two steps where the input is large: first a
grouped count at a fine key (which Spark aggregates partially before the
shuffle), then counts over that much smaller table.  This avoids the row
multiplication Spark uses to evaluate several DISTINCT aggregates at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The daily report's four headline metrics and the names of their medians.
REPORT_METRICS = {
    "steps_sum_24hr": "median_steps",
    "hr_mean_24hr": "median_hr",
    "stress_mean_24hr": "median_stress",
    "n_nonmissing_bbi": "median_bbi_rows",
}


# ------------------------------------------------------------ sample-level QC

def qc_counts(kept: DataFrame) -> DataFrame:
    """Kept samples per (participant, data type)."""
    return (kept.groupBy("participant_id", "data_type")
                .agg(F.count(F.lit(1)).alias("n_rows")))


def qc_coverage(clean: DataFrame) -> DataFrame:
    """Rows, time range, days on both clocks and repeated timestamps.

    Expects kept samples with ``date_utc`` and ``date_local`` (one row per
    timestamp and type, so every timestamp lies in exactly one day pair).
    NULLs count as one value in every distinct count.  Timestamps are grouped
    where deduplication has left them, so only days are shuffled.
    """
    ms = F.col("unixTimestampInMs")
    day = ["participant_id", "data_type", "date_utc", "date_local"]
    per_day = (clean.groupBy(*day, ms).agg(F.count(F.lit(1)).alias("n"))
                    .groupBy(*day)
                    .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_ts"),
                         F.min(ms).alias("lo"), F.max(ms).alias("hi")))
    summary = (per_day.groupBy("participant_id", "data_type")
                      .agg(F.sum("n").cast("long").alias("n_rows"),
                           F.timestamp_millis(F.min("lo")).alias("first_ts"),
                           F.timestamp_millis(F.max("hi")).alias("last_ts"),
                           F.count_distinct(F.struct("date_utc")).alias("n_days_utc"),
                           F.count_distinct(F.struct("date_local")).alias("n_days_local"),
                           F.sum("n_ts").cast("long").alias("n_unique_ts")))
    return summary.withColumn("n_dup_ts", F.col("n_rows") - F.col("n_unique_ts"))


def raw_overview(kept: DataFrame, n_columns: int | None = None) -> DataFrame:
    """(metric, value): Rows, Columns, Participants, Data types."""
    counts = qc_counts(kept)
    cols = len(kept.columns) if n_columns is None else n_columns
    totals = counts.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("Rows"),
                        F.lit(cols).cast("long").alias("Columns"),
                        F.count_distinct("participant_id").alias("Participants"),
                        F.count_distinct("data_type").alias("Data types"))
    return totals.unpivot([], ["Rows", "Columns", "Participants", "Data types"],
                          "metric", "value")


def rows_per_participant(kept: DataFrame) -> DataFrame:
    """Kept samples per participant, largest first."""
    return (kept.groupBy("participant_id").agg(F.count(F.lit(1)).alias("n_rows"))
                .orderBy(F.col("n_rows").desc(), "participant_id"))


def participants_per_type(kept: DataFrame) -> DataFrame:
    """Distinct participants per data type, largest first."""
    return (qc_counts(kept).groupBy("data_type")
                           .agg(F.count(F.lit(1)).alias("n_participants"))
                           .orderBy(F.col("n_participants").desc(), "data_type"))


def loading_report(kept: DataFrame, n_columns: int | None = None) -> DataFrame:
    """The loading report's figures as (section, item, value) rows."""
    counts = qc_counts(kept)
    overview = (raw_overview(kept, n_columns)
                .select(F.lit("overview").alias("section"), F.col("metric").alias("item"),
                        F.col("value").cast("long").alias("value")))
    per_participant = (counts.groupBy("participant_id")
                             .agg(F.sum("n_rows").cast("long").alias("value"))
                             .select(F.lit("participant").alias("section"),
                                     F.col("participant_id").alias("item"), "value"))
    per_type = (counts.groupBy("data_type")
                      .agg(F.count(F.lit(1)).cast("long").alias("value"))
                      .select(F.lit("data_type").alias("section"),
                              F.col("data_type").alias("item"), "value"))
    return overview.unionByName(per_participant).unionByName(per_type)


# ------------------------------------------------------- daily-table reports

def daily_overview(daily: DataFrame) -> DataFrame:
    """(metric, text value): Rows, Participants, First date, Last date."""
    totals = daily.agg(F.count(F.lit(1)).cast("string").alias("Rows"),
                       F.count_distinct("participant_id").cast("string").alias("Participants"),
                       F.date_format(F.min("date"), "yyyy-MM-dd").alias("First date"),
                       F.date_format(F.max("date"), "yyyy-MM-dd").alias("Last date"))
    return totals.unpivot([], ["Rows", "Participants", "First date", "Last date"],
                          "metric", "value")


def observed_days(daily: DataFrame) -> DataFrame:
    """Distinct dates per participant; NULL counts as one value."""
    return (daily.groupBy("participant_id")
                 .agg(F.count_distinct(F.struct("date")).alias("n_days")))


def metric_values(daily: DataFrame, columns: list[str], name: str = "variable",
                  keep_nulls: bool = False) -> DataFrame:
    """Long form (participant_id, ``name``, value) of the present ``columns``."""
    present = [c for c in columns if c in daily.columns]
    if not present:
        raise ValueError("none of the metric columns is present")
    wide = daily.select("participant_id", *[F.col(c).cast("double").alias(c) for c in present])
    long = wide.unpivot(["participant_id"], present, name, "value")
    return long if keep_nulls else long.filter(F.col("value").isNotNull())


def participant_medians(daily: DataFrame, metrics: dict[str, str] = REPORT_METRICS) -> DataFrame:
    """Exact median per (metric, participant) of non-NULL daily values.

    The median of one participant's daily values is bounded by their number
    of days, so the exact per-group percentile stays small.
    """
    present = {c: m for c, m in metrics.items() if c in daily.columns}
    long = metric_values(daily, list(present))
    names = F.create_map(*[F.lit(x) for kv in present.items() for x in kv])
    return (long.withColumn("metric", names[F.col("variable")])
                .groupBy("metric", "participant_id")
                .agg(F.median("value").alias("median")))


def valid_days(daily: DataFrame, min_pct: float = 70.0) -> DataFrame:
    """Rows with wear of at least ``min_pct`` per participant; 0 if none."""
    return (daily.groupBy("participant_id")
                 .agg(F.count_if(F.col("adherence_weartimepc_24hr") >= min_pct)
                      .cast("long").alias("n_valid_days")))


def histogram(values: DataFrame, bins: Column | int) -> DataFrame:
    """Equal-width histogram per variable of (variable, value) rows.

    Bins run from the minimum to the maximum of the non-NULL values; bin i
    (from 1) is [lower, upper), the last bin closed.  A constant variable
    gets one bin with lower = upper.  Empty bins are kept with n = 0.
    ``bins`` may be a number or a column of ``values`` (one bin count per
    variable).  The per-variable statistics table has one row per variable,
    so joining it back is a broadcast of a handful of rows.
    """
    if isinstance(bins, int):
        values = values.withColumn("bins", F.lit(bins))
    else:
        values = values.withColumn("bins", bins)
    values = values.filter(F.col("value").isNotNull())
    stats = (values.groupBy("variable")
                   .agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                        F.max("bins").alias("bins"))
                   .withColumn("bins", F.when(F.col("lo") == F.col("hi"), F.lit(1))
                                        .otherwise(F.col("bins"))))
    v, lo, hi, nb = F.col("value"), F.col("lo"), F.col("hi"), F.col("bins")
    raw_bin = F.floor((v - lo) * nb / (hi - lo)).cast("int") + 1
    bin_no = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, nb))
    counts = (values.drop("bins").join(F.broadcast(stats), "variable")
                    .groupBy("variable", bin_no.alias("bin"))
                    .agg(F.count(F.lit(1)).alias("n")))
    width = (hi - lo) / nb
    edges = (stats.withColumn("bin", F.explode(F.sequence(F.lit(1), nb)))
                  .select("variable", "bin",
                          (lo + (F.col("bin") - 1) * width).alias("lower"),
                          F.when(F.col("bin") == nb, hi)
                           .otherwise(lo + F.col("bin") * width).alias("upper")))
    return (edges.join(counts, ["variable", "bin"], "left")
                 .select("variable", F.col("bin").cast("int").alias("bin"), "lower", "upper",
                         F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def every_variable(summary: DataFrame, columns: list[str], counts: tuple[str, ...] = ()) -> DataFrame:
    """One row of ``summary`` for each column, also if the table has no rows; its ``counts`` are 0 then."""
    names = summary.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("variable"))
    return names.join(summary, "variable", "left").na.fill(0, list(counts))


def missingness(daily: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-missing and missing rows, and percent missing, per metric column."""
    columns = [c for c in columns or list(REPORT_METRICS) if c in daily.columns]
    long = metric_values(daily, columns, keep_nulls=True)
    found = (long.groupBy("variable")
                .agg(F.count("value").alias("n_nonmissing"),
                     F.count_if(F.col("value").isNull()).cast("long").alias("n_missing"),
                     F.count(F.lit(1)).alias("_n"))
                .withColumn("pct_missing", F.col("n_missing") * 100.0 / F.col("_n"))
                .drop("_n"))
    return every_variable(found, columns, ("n_nonmissing", "n_missing"))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("participant_id", "date")) -> list[str]:
    numeric = ("double", "float", "bigint", "int", "smallint", "tinyint", "decimal")
    return [n for n, t in df.dtypes if n not in exclude and t.startswith(numeric)]


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_summary(values: DataFrame, by: list[str], parts: int = 128) -> DataFrame:
    """Minimum, exact quartiles, mean, maximum and NULL count of ``value`` by group.

    Quartiles interpolate linearly between order statistics (position
    1 + (n - 1)p).  Approximate quantiles cut each group into ``parts``, whose
    exact counts tell which parts hold a quartile; only those are ranked, so
    no task sorts or holds a whole group.  The groups are names of columns, a
    list small enough to broadcast.
    """
    value = F.col("value")
    steps = [k / parts for k in range(1, parts)]
    totals = values.groupBy(*by).agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.count_if(value.isNull()).cast("long").alias("n_null"),
        F.array_distinct(F.percentile_approx("value", steps, 100 * parts)).alias("_cuts"))
    placed = (values.filter(value.isNotNull()).groupBy(*by, "value").agg(F.count(F.lit(1)).alias("_n"))
                    .join(F.broadcast(totals.select(*by, "_cuts")), by)
                    .withColumn("_part", F.size(F.filter("_cuts", lambda c: c < value))).drop("_cuts"))

    group = Window.partitionBy(*by)
    at = {name: (F.col("_all") - 1) * p for name, p in QUARTILES.items()}
    holds = lambda low, high, k: (low <= k) & (k < high)
    sizes = (placed.groupBy(*by, "_part").agg(F.sum("_n").alias("_size"))
                   .withColumn("_all", F.sum("_size").over(group))
                   .withColumn("_before", F.sum("_size").over(group.orderBy("_part")) - F.col("_size")))
    ends = [edge(x) for x in at.values() for edge in (F.floor, F.ceil)]
    wanted = sizes.filter(reduce(lambda a, b: a | b, [
        holds(F.col("_before"), F.col("_before") + F.col("_size"), k) for k in ends])).drop("_size")
    high = F.col("_before") + F.sum("_n").over(Window.partitionBy(*by, "_part").orderBy("value"))
    ranked = placed.join(wanted, [*by, "_part"]).withColumn("_high", high).withColumn("_low", F.col("_high") - F.col("_n"))
    found = lambda k: F.max(F.when(holds(F.col("_low"), F.col("_high"), k), value))
    pairs = ranked.groupBy(*by).agg(F.max("_all").alias("_all"), *[
        found(edge(x)).alias(f"_{name}_{edge.__name__}") for name, x in at.items() for edge in (F.floor, F.ceil)])

    def between(name: str) -> Column:
        a, b = F.col(f"_{name}_floor"), F.col(f"_{name}_ceil")
        return F.when(a == b, a).otherwise(a + (b - a) * (at[name] - F.floor(at[name]))).alias(name)

    return (totals.join(pairs.select(*by, *map(between, QUARTILES)), by, "left")
                  .select(*by, "min", "q1", "median", "mean", "q3", "max", "n_null"))


def column_summary(daily: DataFrame) -> DataFrame:
    """``value_summary`` of each numeric column of a daily table."""
    columns = numeric_columns(daily)
    return every_variable(value_summary(metric_values(daily, columns, keep_nulls=True), ["variable"]), columns, ("n_null",))


def report_distributions(daily: DataFrame) -> DataFrame:
    """The eleven (variable, value, bins) distributions of the daily report."""
    rows = metric_values(daily, list(REPORT_METRICS) + ["adherence_weartimepc_24hr"])
    rows = rows.select("variable", "value", F.lit(40).alias("bins"))
    days = observed_days(daily).select(F.lit("n_days").alias("variable"),
                                       F.col("n_days").cast("double").alias("value"),
                                       F.lit(30).alias("bins"))
    medians = participant_medians(daily).select(F.col("metric").alias("variable"),
                                                F.col("median").alias("value"),
                                                F.lit(30).alias("bins"))
    valid = valid_days(daily).select(F.lit("n_valid_days").alias("variable"),
                                     F.col("n_valid_days").cast("double").alias("value"),
                                     F.lit(30).alias("bins"))
    return reduce(DataFrame.unionByName, [rows, days, medians, valid])


def day_histograms(daily: DataFrame) -> DataFrame:
    """Equal-width histograms of the daily report's eleven distributions."""
    dist = report_distributions(daily)
    return histogram(dist.select("variable", "value", "bins"), F.col("bins"))


# Daily columns whose per-participant medians the profile reports.
PROFILE_MEDIANS = {
    "hr_mean_24hr": "median_hr",
    "stress_mean_24hr": "median_stress",
    "steps_sumsteps_24hr": "median_steps",
    "hrv_rmssd_24hr": "median_rmssd",
}


def participant_profile(daily: DataFrame, min_pct: float = 70.0) -> DataFrame:
    """Observed days, valid days and exact medians of daily values per participant.

    One grouped aggregation by participant; each median collects only that
    participant's daily values.
    """
    aggs = [F.count_distinct("date").alias("n_days"),
            F.count_if(F.col("adherence_weartimepc_24hr") >= min_pct).cast("long").alias("n_valid_days")]
    aggs += [F.median(F.col(c)).alias(name) for c, name in PROFILE_MEDIANS.items()]
    return daily.groupBy("participant_id").agg(*aggs)
