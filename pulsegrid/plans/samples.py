"""Jobs over the raw sample table: dedup, cleaning, validation and QC.

Each function takes a session and the study root holding
``device_samples.parquet`` and returns a DataFrame (lazily; apart from counting
the samples, nothing runs until it is written or collected), unless it is
documented to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import clean as C
from pulsegrid.operators import dedupe as D
from pulsegrid.operators import quality as Q
from pulsegrid.plans.common import KEPT_SAMPLES_SQL, clean_samples
from pulsegrid.sources.tables import device_samples

KEY = ["participant_id", "data_type", "unixTimestampInMs"]


def kept(spark: SparkSession, root: str) -> DataFrame:
    return D.kept_samples(device_samples(spark, root))


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """The first row per sample key in read order, all columns."""
    return kept(spark, root)


def dedupe_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows before and after dedup."""
    return D.dedupe_audit(device_samples(spark, root))


def download_conflicts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many samples arrive more than once, and for how many the copies disagree.

    Dedup keeps the first copy only, so each disagreement is a value it drops.
    All rows of such samples are written below ``out`` as ``conflicting_rows``,
    the counts by participant and data type as ``conflict_counts``.  Rows
    without a timestamp count in ``n_rows`` alone.
    """
    from pulsegrid.session import scratch_path
    from pulsegrid.sources.stage import write_stage

    out = out or scratch_path(spark, "download-conflicts")
    raw = device_samples(spark, root)
    work = scratch_path(spark, "sample-agreement")
    write_stage(D.sample_agreement(raw), work)
    samples = spark.read.parquet(work)
    write_stage(raw.join(samples.filter("differ").select(*KEY), KEY, "left_semi"), f"{out}/conflicting_rows")
    timed = F.col("unixTimestampInMs").isNotNull()
    write_stage(samples.groupBy("participant_id", "data_type")
                       .agg(F.sum("n").cast("long").alias("n_rows"),
                            F.count_if(timed).cast("long").alias("n_samples"),
                            F.count_if(timed & (F.col("n") > 1)).cast("long").alias("n_repeated"),
                            F.count_if("differ").cast("long").alias("n_conflicting")), f"{out}/conflict_counts")
    return spark.read.parquet(f"{out}/conflict_counts")


def add_utc_time(spark: SparkSession, root: str) -> DataFrame:
    return C.add_utc_time(kept(spark, root)).select(*KEY, "ts_utc", "date_utc", "hour_utc")


def clean_timezone(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_timezone(kept(spark, root)).select(*KEY, "timezone")


def add_local_time(spark: SparkSession, root: str) -> DataFrame:
    df = C.add_local_time(spark, C.clean_timezone(kept(spark, root)))
    return df.select(*KEY, "ts_local", "date_local", "hour_local", "timezone_used")


def validate_observations(spark: SparkSession, root: str) -> DataFrame:
    """The one-row usability check; raises when it fails."""
    return C.validate_observations(device_samples(spark, root))


def plausible_samples(spark: SparkSession, root: str) -> DataFrame:
    filtered = D.kept_samples(device_samples(spark, root), list(C.PLAUSIBLE_RANGES))
    return C.plausible_samples(filtered).select(*KEY, "value")


def stress_bands(spark: SparkSession, root: str) -> DataFrame:
    stress = D.kept_samples(device_samples(spark, root), ["garmin-device-stress"])
    lo, hi = C.PLAUSIBLE_RANGES["garmin-device-stress"][1:]
    banded = C.stress_bands(C.filter_plausible(stress, "stressLevel", lo, hi))
    return banded.select("participant_id", "unixTimestampInMs", "stressLevel",
                         *C.STRESS_BANDS)


def qc_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.qc_counts(kept(spark, root))


def qc_coverage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the coverage table under ``out`` and return it as stored."""
    from pulsegrid.session import scratch_path

    out = out or scratch_path(spark, "qc-coverage")
    Q.qc_coverage(clean_samples(spark, root, clock="local")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def raw_overview(spark: SparkSession, root: str) -> DataFrame:
    raw = device_samples(spark, root)
    return Q.raw_overview(D.kept_samples(raw), n_columns=len(raw.columns))


def rows_per_participant(spark: SparkSession, root: str) -> DataFrame:
    return Q.rows_per_participant(kept(spark, root))


def participants_per_type(spark: SparkSession, root: str) -> DataFrame:
    return Q.participants_per_type(kept(spark, root))


def loading_report(spark: SparkSession, root: str) -> DataFrame:
    raw = device_samples(spark, root)
    return Q.loading_report(D.kept_samples(raw), n_columns=len(raw.columns))


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """The clean observation table: kept samples with UTC and local time columns."""
    return clean_samples(spark, root, clock="local")


def write_by_type(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write kept samples split by type and return (data_type, type_key, n_rows)."""
    from pulsegrid.session import scratch_path
    from pulsegrid.sources.stage import type_partition_counts
    from pulsegrid.sources.stage import write_by_type as write_split

    out = out or scratch_path(spark, "by-type")
    write_split(kept(spark, root), out)
    return type_partition_counts(spark.read.parquet(out).drop("type_key"))


def observation_cleaning(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate, clean and store the sample table; return the stored clean table.

    Fails before writing if the raw table is empty or has no numeric
    timestamp.  Writes under ``out``: ``clean_observations`` (whole, replacing
    an earlier one), ``clean_by_type`` (one partition per type key) and
    ``qc_coverage``.
    """
    from pulsegrid.session import scratch_path
    from pulsegrid.sources.stage import write_by_type as write_split
    from pulsegrid.sources.stage import write_stage

    raw = device_samples(spark, root)
    C.validate_observations(raw)
    out = out or scratch_path(spark, "clean")
    write_stage(clean_samples(spark, root, clock="local"), f"{out}/clean_observations")
    clean = spark.read.parquet(f"{out}/clean_observations")
    write_split(clean, f"{out}/clean_by_type")
    write_stage(Q.qc_coverage(clean), f"{out}/qc_coverage")
    return clean


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views by their names;
# tests compare each query with its statement.

DEDUPE_OBSERVATIONS_SQL = KEPT_SAMPLES_SQL + """
SELECT * EXCLUDE (ts, d) FROM kept"""

DEDUPE_AUDIT_SQL = """
SELECT count(*) AS n_rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT participant_id, data_type, unixTimestampInMs
                              FROM device_samples)) AS n_rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT participant_id, data_type,
                   unixTimestampInMs FROM device_samples)) AS n_removed
FROM device_samples"""

DOWNLOAD_CONFLICTS_SQL = """
WITH v AS (
  SELECT participant_id, data_type, unixTimestampInMs AS ts,
         row(CASE WHEN NOT isnan(bbi) THEN bbi END,
             CASE WHEN NOT isnan(beatsPerMinute) THEN beatsPerMinute END,
             CASE WHEN NOT isnan(stressLevel) THEN stressLevel END,
             CASE WHEN NOT isnan(steps) THEN steps END,
             CASE WHEN NOT isnan(totalSteps) THEN totalSteps END,
             CASE WHEN NOT isnan(zeroCrossingCount) THEN zeroCrossingCount END,
             CASE WHEN NOT isnan(spo2) THEN spo2 END) AS measures
  FROM device_samples
), s AS (
  SELECT participant_id, data_type, ts, count(*) AS n, count(DISTINCT measures) AS versions FROM v GROUP BY ALL
)
SELECT participant_id, data_type, sum(n) AS n_rows, count(ts) AS n_samples,
       count(*) FILTER (WHERE ts IS NOT NULL AND n > 1) AS n_repeated,
       count(*) FILTER (WHERE ts IS NOT NULL AND versions > 1) AS n_conflicting
FROM s GROUP BY ALL"""

ADD_UTC_TIME_SQL = KEPT_SAMPLES_SQL + """
SELECT participant_id, data_type, unixTimestampInMs, ts AS ts_utc, d AS date_utc,
       CAST(hour(ts) AS INTEGER) AS hour_utc
FROM kept"""

CLEAN_TIMEZONE_SQL = KEPT_SAMPLES_SQL + """
SELECT participant_id, data_type, unixTimestampInMs, NULLIF(trim(timezone), '') AS timezone
FROM kept"""

ADD_LOCAL_TIME_SQL = KEPT_SAMPLES_SQL + """
, zoned AS (
  SELECT *, CASE WHEN unixTimestampInMs IS NOT NULL
                  AND NULLIF(trim(timezone), '') IN (
                      SELECT name FROM pg_timezone_names()
                      WHERE name LIKE '%/%' OR name IN ('UTC', 'GMT'))
             THEN trim(timezone) END AS zone
  FROM kept
)
SELECT participant_id, data_type, unixTimestampInMs,
       CASE WHEN zone IS NULL THEN ts ELSE timezone(zone, CAST(ts AS TIMESTAMPTZ)) END AS ts_local,
       CAST(CASE WHEN zone IS NULL THEN ts ELSE timezone(zone, CAST(ts AS TIMESTAMPTZ)) END AS DATE)
         AS date_local,
       CAST(hour(CASE WHEN zone IS NULL THEN ts ELSE timezone(zone, CAST(ts AS TIMESTAMPTZ)) END)
            AS INTEGER) AS hour_local,
       coalesce(zone, 'UTC_fallback') AS timezone_used
FROM zoned"""

VALIDATE_OBSERVATIONS_SQL = """
SELECT count(*) AS n_rows, count(unixTimestampInMs) AS n_with_timestamp,
       count(*) > 0 AND count(unixTimestampInMs) > 0 AS passed
FROM device_samples"""

PLAUSIBLE_SAMPLES_SQL = KEPT_SAMPLES_SQL + """
SELECT participant_id, data_type, unixTimestampInMs,
       CASE data_type WHEN 'garmin-device-bbi' THEN bbi
                      WHEN 'garmin-device-stress' THEN stressLevel
                      ELSE beatsPerMinute END AS value
FROM kept
WHERE (data_type = 'garmin-device-bbi' AND bbi BETWEEN 300 AND 2000)
   OR (data_type = 'garmin-device-stress' AND stressLevel BETWEEN 1 AND 100)
   OR (data_type = 'garmin-device-heart-rate' AND beatsPerMinute BETWEEN 20 AND 250)"""

STRESS_BANDS_SQL = KEPT_SAMPLES_SQL + """
SELECT participant_id, unixTimestampInMs, stressLevel,
       CAST(stressLevel BETWEEN 1 AND 25 AS INTEGER) AS stress_rest_flag,
       CAST(stressLevel BETWEEN 26 AND 50 AS INTEGER) AS stress_low_flag,
       CAST(stressLevel BETWEEN 51 AND 75 AS INTEGER) AS stress_medium_flag,
       CAST(stressLevel BETWEEN 76 AND 100 AS INTEGER) AS stress_high_flag
FROM kept WHERE data_type = 'garmin-device-stress' AND stressLevel BETWEEN 1 AND 100"""

QC_COUNTS_SQL = KEPT_SAMPLES_SQL + """
SELECT participant_id, data_type, count(*) AS n_rows FROM kept GROUP BY ALL"""

RAW_OVERVIEW_SQL = KEPT_SAMPLES_SQL + """
SELECT 'Rows' AS metric, count(*) AS value FROM kept
UNION ALL SELECT 'Columns', 16
UNION ALL SELECT 'Participants', count(DISTINCT participant_id) FROM kept
UNION ALL SELECT 'Data types', count(DISTINCT data_type) FROM kept"""

ROWS_PER_PARTICIPANT_SQL = KEPT_SAMPLES_SQL + """
SELECT participant_id, count(*) AS n_rows FROM kept GROUP BY ALL ORDER BY n_rows DESC"""

PARTICIPANTS_PER_TYPE_SQL = KEPT_SAMPLES_SQL + """
SELECT data_type, count(DISTINCT participant_id) AS n_participants
FROM kept GROUP BY ALL ORDER BY n_participants DESC"""

LOADING_REPORT_SQL = KEPT_SAMPLES_SQL + """
SELECT 'overview' AS section, 'Rows' AS item, count(*) AS value FROM kept
UNION ALL SELECT 'overview', 'Columns', 16
UNION ALL SELECT 'overview', 'Participants', count(DISTINCT participant_id) FROM kept
UNION ALL SELECT 'overview', 'Data types', count(DISTINCT data_type) FROM kept
UNION ALL SELECT 'participant', participant_id, count(*) FROM kept GROUP BY participant_id
UNION ALL SELECT 'data_type', data_type, count(DISTINCT participant_id) FROM kept GROUP BY data_type"""
