"""Approximate QC jobs over the raw sample and stored daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import approx as A
from pulsegrid.sources.tables import daily_metrics, device_samples


def approx_participants_per_type(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_participants_per_type(device_samples(spark, root))


def approx_metric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_metric_quantiles(daily_metrics(spark, root))


def approx_coverage(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_coverage(device_samples(spark, root))
