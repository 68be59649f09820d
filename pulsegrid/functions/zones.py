"""Time-zone validation and local wall-clock expressions.

A sample's zone is trusted only when it is an IANA region name spelled
exactly as the tz database spells it.  Anything else (abbreviations such as
``BST``, offsets such as ``+01:00``, wrong case, made-up names) falls back to
UTC, because Spark would either reject the name or read it differently
(``BST`` is Bangladesh time to the JVM).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.columns import epoch_ntz

UTC_FALLBACK = "UTC_fallback"


@lru_cache(maxsize=1)
def _jvm_zone_names(names: tuple[str, ...]) -> frozenset[str]:
    return frozenset(names)


def iana_zone_names(spark: SparkSession) -> frozenset[str]:
    """Region names known to the JVM's tz database.

    The JVM evaluates the conversions, so its list is the one that decides
    what can be applied.  Legacy ``SystemV/*`` aliases are not IANA names and
    are left out.  The list is a few hundred names, independent of the data.
    """
    zone_ids = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    names = tuple(sorted(z for z in zone_ids if not z.startswith("SystemV/")))
    return _jvm_zone_names(names)


def trimmed_zone(tz: Column) -> Column:
    """Zone text with outer white space removed; empty becomes NULL."""
    trimmed = F.regexp_replace(tz, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def usable_zone(spark: SparkSession, tz: Column) -> Column:
    """The zone if it is a valid IANA name, else NULL."""
    names = sorted(iana_zone_names(spark))
    return F.when(tz.isin(names), tz)


def local_wall_clock(ms: Column, zone: Column) -> Column:
    """Local wall clock (TIMESTAMP_NTZ) of epoch ms in ``zone``, UTC if NULL.

    Uses the offset in force at that instant, so clock changes are followed.
    """
    return F.convert_timezone(F.lit("UTC"), F.coalesce(zone, F.lit("UTC")),
                              epoch_ntz(ms))
