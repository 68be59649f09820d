"""Cleaning kept samples: time columns, zones, validation, range filters.

Dates and hours on the UTC clock come from epoch arithmetic, so they do not
depend on the session time zone.  Local wall-clock columns use the zone of
each sample when it is a valid IANA name, and UTC otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.columns import epoch_date, epoch_hour
from pulsegrid.functions.zones import (UTC_FALLBACK, local_wall_clock,
                                       trimmed_zone, usable_zone)

# Plausible inclusive ranges of each filtered measure, by data type.
PLAUSIBLE_RANGES = {
    "garmin-device-bbi": ("bbi", 300.0, 2000.0),
    "garmin-device-stress": ("stressLevel", 1.0, 100.0),
    "garmin-device-heart-rate": ("beatsPerMinute", 20.0, 250.0),
}

# Inclusive stress bands on the 1-100 scale.
STRESS_BANDS = {
    "stress_rest_flag": (1, 25),
    "stress_low_flag": (26, 50),
    "stress_medium_flag": (51, 75),
    "stress_high_flag": (76, 100),
}


class ValidationError(RuntimeError):
    """The sample table cannot be used."""


def add_utc_time(df: DataFrame) -> DataFrame:
    """``ts_utc`` (instant, ms kept), ``date_utc`` and ``hour_utc`` (0-23)."""
    ms = F.col("unixTimestampInMs")
    return df.withColumns({
        "ts_utc": F.timestamp_millis(ms),
        "date_utc": epoch_date(ms),
        "hour_utc": epoch_hour(ms),
    })


def clean_timezone(df: DataFrame) -> DataFrame:
    """Trim the zone text; empty becomes NULL; a missing column is added."""
    if "timezone" not in df.columns:
        return df.withColumn("timezone", F.lit(None).cast("string"))
    return df.withColumn("timezone", trimmed_zone(F.col("timezone")))


def add_local_time(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``ts_local`` (TIMESTAMP_NTZ), ``date_local``, ``hour_local``, ``timezone_used``.

    Expects a trimmed ``timezone`` (see :func:`clean_timezone`).  NULL
    timestamps give NULL time columns and ``UTC_fallback``.
    """
    zone = usable_zone(spark, F.col("timezone"))
    ms = F.col("unixTimestampInMs")
    local = local_wall_clock(ms, zone)
    return (df.withColumn("_zone", zone)
              .withColumns({
                  "ts_local": local,
                  "date_local": F.to_date(local),
                  "hour_local": F.hour(local),
                  "timezone_used": F.when(ms.isNotNull() & F.col("_zone").isNotNull(),
                                          F.col("_zone")).otherwise(F.lit(UTC_FALLBACK)),
              })
              .drop("_zone"))


def add_time_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """UTC columns, trimmed zone and local columns, in that order."""
    return add_local_time(spark, clean_timezone(add_utc_time(df)))


def validation_counts(raw: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_with_timestamp`` and ``passed``."""
    if "unixTimestampInMs" not in raw.columns:
        raise ValidationError("the sample table has no unixTimestampInMs column")
    return (raw.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count("unixTimestampInMs").alias("n_with_timestamp"))
               .withColumn("passed", (F.col("n_rows") > 0) & (F.col("n_with_timestamp") > 0)))


def validate_observations(raw: DataFrame) -> DataFrame:
    """Run the check and raise :class:`ValidationError` if it fails.

    Returns the one-row check table.  Rows with a NULL timestamp stay in the
    data; they only fail the check if no row has a timestamp.
    """
    counts = validation_counts(raw)
    row = counts.first()
    if row is None or not row["passed"]:
        n_rows = 0 if row is None else row["n_rows"]
        n_ts = 0 if row is None else row["n_with_timestamp"]
        raise ValidationError(
            f"sample table unusable: {n_rows} rows, {n_ts} with a numeric timestamp")
    return counts


def in_range(c: Column, lo: float, hi: float) -> Column:
    """Non-NULL and inside the inclusive range."""
    return c.isNotNull() & (c >= lo) & (c <= hi)


def filter_plausible(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Drop NULLs and values outside ``[lo, hi]``."""
    return df.filter(in_range(F.col(column), lo, hi))


def plausible_samples(kept: DataFrame) -> DataFrame:
    """Kept BBI, stress and heart-rate samples inside their plausible range.

    ``value`` is the type's measure; other types give no rows.
    """
    value = F.lit(None).cast("double")
    keep = F.lit(False)
    for data_type, (column, lo, hi) in PLAUSIBLE_RANGES.items():
        is_type = F.col("data_type") == data_type
        value = F.when(is_type, F.col(column)).otherwise(value)
        keep = keep | (is_type & in_range(F.col(column), lo, hi))
    return kept.filter(keep).withColumn("value", value)


def stress_bands(stress: DataFrame) -> DataFrame:
    """0/1 band flags of plausible stress samples; 25.5 is in no band."""
    level = F.col("stressLevel")
    return stress.withColumns({
        name: ((level >= lo) & (level <= hi)).cast("int")
        for name, (lo, hi) in STRESS_BANDS.items()
    })
