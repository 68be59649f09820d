"""Shared loading steps of the jobs: kept samples with their time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators.clean import add_time_columns, add_utc_time
from pulsegrid.operators.dedupe import kept_samples
from pulsegrid.sources.tables import device_samples


def clean_samples(spark: SparkSession, root: str, data_types: list[str] | None = None,
                  clock: str = "utc") -> DataFrame:
    """Kept samples of ``data_types`` with UTC (and, if asked, local) time columns."""
    kept = kept_samples(device_samples(spark, root), data_types)
    if clock == "utc":
        return add_utc_time(kept)
    return add_time_columns(spark, kept)


def with_times(spark: SparkSession, kept: DataFrame, clock: str = "utc") -> DataFrame:
    """Add the time columns a daily operator on ``clock`` needs."""
    if clock == "utc":
        return add_utc_time(kept)
    return add_time_columns(spark, kept)


# Reference SQL (DuckDB dialect) for the kept samples: the first row per
# sample key in read order, NaN measures as NULL.  Query SQL below starts
# from this CTE.
KEPT_SAMPLES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY participant_id, data_type, unixTimestampInMs
    ORDER BY batch_folder, source_file, line_no) AS rn
  FROM device_samples
), kept AS (
  SELECT participant_id, batch_folder, data_type, source_file, line_no, timezone,
         unixTimestampInMs, isoDate, deviceType,
         CASE WHEN isnan(bbi) THEN NULL ELSE bbi END AS bbi,
         CASE WHEN isnan(beatsPerMinute) THEN NULL ELSE beatsPerMinute END AS beatsPerMinute,
         CASE WHEN isnan(stressLevel) THEN NULL ELSE stressLevel END AS stressLevel,
         CASE WHEN isnan(steps) THEN NULL ELSE steps END AS steps,
         CASE WHEN isnan(totalSteps) THEN NULL ELSE totalSteps END AS totalSteps,
         CASE WHEN isnan(zeroCrossingCount) THEN NULL ELSE zeroCrossingCount END AS zeroCrossingCount,
         CASE WHEN isnan(spo2) THEN NULL ELSE spo2 END AS spo2,
         epoch_ms(unixTimestampInMs) AS ts,
         CAST(epoch_ms(unixTimestampInMs) AS DATE) AS d
  FROM ranked WHERE rn = 1
)"""
