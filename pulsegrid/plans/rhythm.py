"""Jobs on sleep habits and daily rhythm, all on the participants' local clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import rhythm as R
from pulsegrid.operators import sleep as W
from pulsegrid.operators.clean import filter_plausible, PLAUSIBLE_RANGES
from pulsegrid.operators.daily import STRESS
from pulsegrid.operators.dedupe import kept_by_minute, kept_samples
from pulsegrid.sources.tables import device_samples


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return kept_by_minute(device_samples(spark, root))


def sleep_regularity(spark: SparkSession, root: str) -> DataFrame:
    """Sleep regularity index of each participant."""
    return R.sleep_regularity(W.classified_minutes(_kept(spark, root), spark, "local"))


def rest_activity_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """How stable, how broken up and how marked each participant's day is."""
    return R.rest_activity_rhythm(W.worn_minutes(_kept(spark, root), spark, "local"))


def sleep_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Effect of a longer night on the next day's heart rate, movement and stress."""
    stress = filter_plausible(kept_samples(device_samples(spark, root), [STRESS]), *PLAUSIBLE_RANGES[STRESS])
    return R.sleep_next_day(R.nights_and_next_days(W.classified_minutes(_kept(spark, root), spark, "local"), stress))
