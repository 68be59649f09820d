"""Samples that can be given to others: pseudonyms, and times without dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.columns import MEASURE_COLUMNS, MS_PER_DAY
from pulsegrid.functions.zones import local_wall_clock, trimmed_zone, usable_zone

PID = "participant_id"


def participant_pseudonym(participant: Column, secret: str) -> Column:
    """A keyed digest of the id; without the secret it can't be computed.  NULL stays NULL."""
    if not secret:
        raise ValueError("a secret is needed to make pseudonyms")
    inner = F.sha2(F.concat(F.lit(secret), F.lit(":"), participant), 256)
    return F.sha2(F.concat(F.lit(secret), F.lit(":"), inner), 256)


def study_starts(spark: SparkSession, kept: DataFrame) -> DataFrame:
    """Each participant's earliest time, and the time of day that its clock showed then.

    The clock is that of the earliest sample with a valid zone, or UTC.  Each zone's
    earliest time is found first, so that only these few rows are compared as a whole.
    """
    ms = F.col("unixTimestampInMs")
    zone = usable_zone(spark, trimmed_zone(F.col("timezone")))
    earliest = F.when(F.col("zone").isNotNull() & ms.isNotNull(), F.struct(ms, "data_type"))
    first = kept.groupBy(PID, "data_type", "timezone").agg(F.min(ms).alias("unixTimestampInMs")).withColumn("zone", zone)
    starts = first.groupBy(PID).agg(F.min(ms).alias("start_ms"), F.min_by("zone", earliest).alias("zone"))
    wall = local_wall_clock(F.col("start_ms"), F.col("zone"))
    seconds = F.hour(wall) * 3600 + F.minute(wall) * 60 + F.floor(F.second(wall))
    return starts.select(F.col(PID).alias("start_of"), "start_ms", (seconds * 1000 + F.pmod("start_ms", F.lit(1000))).alias("day_ms"))


def shareable_samples(spark: SparkSession, kept: DataFrame, secret: str) -> DataFrame:
    """Kept samples under pseudonyms, timed in elapsed ms of the study.

    Time counts from midnight before the participant's first sample and then runs
    evenly, so neither dates nor clock changes can be read from it.  Folder, file,
    device and zone names are left out.  ``kept`` is read twice.
    """
    pseudonym = participant_pseudonym(F.col(PID), secret)
    elapsed = F.col("unixTimestampInMs") - F.col("start_ms") + F.col("day_ms")
    return (kept.join(study_starts(spark, kept), F.col(PID).eqNullSafe(F.col("start_of")), "left")
                .select(pseudonym.alias("participant"), "data_type", elapsed.cast("long").alias("study_time_ms"), *MEASURE_COLUMNS))
