"""Stored tables the jobs read: raw samples, export files and daily metrics.

Each table lives as Parquet under a study root as ``<root>/<name>.parquet``.
Readers pass explicit schemas so that no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SAMPLE_SCHEMA = (
    "participant_id STRING, batch_folder STRING, data_type STRING, "
    "source_file STRING, line_no INT, timezone STRING, "
    "unixTimestampInMs BIGINT, isoDate STRING, deviceType STRING, "
    "bbi DOUBLE, beatsPerMinute DOUBLE, stressLevel DOUBLE, steps DOUBLE, "
    "totalSteps DOUBLE, zeroCrossingCount DOUBLE, spo2 DOUBLE")

EXPORT_FILE_SCHEMA = ("path STRING, modification_time TIMESTAMP, "
                      "length BIGINT, content STRING")

DAILY_METRICS_SCHEMA = (
    "participant_id STRING, date DATE, steps_sum_24hr DOUBLE, "
    "steps_max_total_24hr DOUBLE, n_rows_step BIGINT, hr_mean_24hr DOUBLE, "
    "hr_min_24hr DOUBLE, hr_max_24hr DOUBLE, n_rows_hr BIGINT, "
    "stress_mean_24hr DOUBLE, stress_max_24hr DOUBLE, n_rows_stress BIGINT, "
    "n_rows_bbi BIGINT, n_nonmissing_bbi BIGINT, mean_bbi_24hr DOUBLE, "
    "sd_bbi_24hr DOUBLE, adherence_weartime_24hr DOUBLE, "
    "adherence_weartimepc_24hr DOUBLE")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def device_samples(spark: SparkSession, root: str) -> DataFrame:
    """Stacked raw samples, one row per data line of an export file."""
    return read_table(spark, root, "device_samples", SAMPLE_SCHEMA)


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """The export tree as files: relative path, time, length and text."""
    return read_table(spark, root, "export_files", EXPORT_FILE_SCHEMA)


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """A stored combined daily table as the daily report reads it."""
    return read_table(spark, root, "daily_metrics", DAILY_METRICS_SCHEMA)
