"""Report tables over a stored daily table (``daily_metrics.parquet``).

The daily table is read as stored: repeated participant-days count as they
are, which is what the report shows and what the duplicate check flags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import daily as M
from pulsegrid.operators import quality as Q
from pulsegrid.plans.daily import daily_parts
from pulsegrid.session import scratch_path
from pulsegrid.sources.stage import write_stage
from pulsegrid.sources.tables import daily_metrics


def duplicate_days(spark: SparkSession, root: str) -> DataFrame:
    return M.duplicate_days(daily_metrics(spark, root))


def daily_overview(spark: SparkSession, root: str) -> DataFrame:
    return Q.daily_overview(daily_metrics(spark, root))


def observed_days(spark: SparkSession, root: str) -> DataFrame:
    return Q.observed_days(daily_metrics(spark, root))


def participant_medians(spark: SparkSession, root: str) -> DataFrame:
    return Q.participant_medians(daily_metrics(spark, root))


def valid_days(spark: SparkSession, root: str) -> DataFrame:
    return Q.valid_days(daily_metrics(spark, root))


def day_histograms(spark: SparkSession, root: str) -> DataFrame:
    return Q.day_histograms(daily_metrics(spark, root))


def missingness(spark: SparkSession, root: str) -> DataFrame:
    return Q.missingness(daily_metrics(spark, root))


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.column_summary(daily_metrics(spark, root))


def metric_table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of every numeric column of the five computed daily metric tables.

    Each table is summarised by itself, before any join.  The values are
    stored first, as the summary reads them more than once.  A column without
    values keeps its row.
    """
    tables = daily_parts(spark, root)
    names = [(t, c) for t, table in tables.items() for c in Q.numeric_columns(table)]
    values = reduce(DataFrame.unionByName, [
        Q.metric_values(table, Q.numeric_columns(table), keep_nulls=True)
         .select(F.lit(t).alias("metric_table"), "variable", "value") for t, table in tables.items()])
    path = scratch_path(spark, "metric-values")
    write_stage(values, path)
    summary = Q.value_summary(spark.read.parquet(path), ["metric_table", "variable"])
    return (spark.createDataFrame(names, "metric_table string, variable string")
                 .join(summary, ["metric_table", "variable"], "left").fillna(0, ["n_null"]))


REPORT_TABLES = ("overview", "observed_days", "participant_medians", "histograms",
                 "valid_days", "missingness", "duplicate_days")


def daily_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the daily-summary report's tables and return its overview.

    Tables under ``out``: the overview, observed days, medians, histograms,
    valid days, missingness and the duplicate-day check.
    """
    out = out or scratch_path(spark, "daily-report")
    daily = daily_metrics(spark, root)
    tables = {
        "overview": Q.daily_overview(daily),
        "observed_days": Q.observed_days(daily),
        "participant_medians": Q.participant_medians(daily),
        "histograms": Q.day_histograms(daily),
        "valid_days": Q.valid_days(daily),
        "missingness": Q.missingness(daily),
        "duplicate_days": M.duplicate_days(daily),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/overview")


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the stored daily table, registered as daily_metrics.

DUPLICATE_DAYS_SQL = """
SELECT participant_id, date, count(*) AS n_rows FROM daily_metrics GROUP BY ALL HAVING count(*) > 1"""

DAILY_OVERVIEW_SQL = """
SELECT 'Rows' AS metric, CAST(count(*) AS VARCHAR) AS value FROM daily_metrics
UNION ALL SELECT 'Participants', CAST(count(DISTINCT participant_id) AS VARCHAR) FROM daily_metrics
UNION ALL SELECT 'First date', strftime(min(date), '%Y-%m-%d') FROM daily_metrics
UNION ALL SELECT 'Last date', strftime(max(date), '%Y-%m-%d') FROM daily_metrics"""

OBSERVED_DAYS_SQL = """
SELECT participant_id, count(DISTINCT date) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS n_days
FROM daily_metrics GROUP BY ALL"""

PARTICIPANT_MEDIANS_SQL = """
SELECT 'median_steps' AS metric, participant_id, median(steps_sum_24hr) AS median
FROM daily_metrics WHERE steps_sum_24hr IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'median_hr', participant_id, median(hr_mean_24hr)
FROM daily_metrics WHERE hr_mean_24hr IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'median_stress', participant_id, median(stress_mean_24hr)
FROM daily_metrics WHERE stress_mean_24hr IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'median_bbi_rows', participant_id, median(CAST(n_nonmissing_bbi AS DOUBLE))
FROM daily_metrics WHERE n_nonmissing_bbi IS NOT NULL GROUP BY ALL"""

VALID_DAYS_SQL = """
SELECT participant_id, count(*) FILTER (WHERE adherence_weartimepc_24hr >= 70) AS n_valid_days
FROM daily_metrics GROUP BY ALL"""

MISSINGNESS_SQL = """
WITH metrics AS (
  SELECT CAST(steps_sum_24hr AS DOUBLE) AS steps_sum_24hr, CAST(hr_mean_24hr AS DOUBLE) AS hr_mean_24hr,
         CAST(stress_mean_24hr AS DOUBLE) AS stress_mean_24hr,
         CAST(n_nonmissing_bbi AS DOUBLE) AS n_nonmissing_bbi
  FROM daily_metrics
)
SELECT variable, count(value) AS n_nonmissing, count(*) - count(value) AS n_missing,
       100.0 * (count(*) - count(value)) / count(*) AS pct_missing
FROM metrics UNPIVOT INCLUDE NULLS (value FOR variable IN (steps_sum_24hr, hr_mean_24hr,
                                                        stress_mean_24hr, n_nonmissing_bbi))
GROUP BY ALL"""

COLUMN_SUMMARY_SQL = """
WITH metrics AS (SELECT COLUMNS(* EXCLUDE (participant_id, date))::DOUBLE FROM daily_metrics)
SELECT variable, min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, avg(value) AS mean,
       quantile_cont(value, 0.75) AS q3, max(value) AS max,
       count(*) - count(value) AS n_null
FROM metrics UNPIVOT INCLUDE NULLS (value FOR variable IN (
  steps_sum_24hr, steps_max_total_24hr, n_rows_step, hr_mean_24hr, hr_min_24hr, hr_max_24hr, n_rows_hr, stress_mean_24hr, stress_max_24hr, n_rows_stress, n_rows_bbi, n_nonmissing_bbi, mean_bbi_24hr, sd_bbi_24hr, adherence_weartime_24hr, adherence_weartimepc_24hr))
GROUP BY ALL"""
