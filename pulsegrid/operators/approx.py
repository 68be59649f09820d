"""Sketch-based summaries for very large studies.

HyperLogLog distinct counts and Greenwald-Khanna quantiles keep a fixed,
small buffer per group and merge partial sketches before the shuffle, so
their cost does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import epoch_date
from pulsegrid.operators.quality import every_variable, metric_values, numeric_columns

# Distinct-count sketches hold 2**14 registers: exact for small groups, and a
# standard error below 1% for large ones.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct(value: Column, bits: int) -> Column:
    """Estimated number of distinct values that are not NULL."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, bits)), F.lit(0)).cast("long")


def approx_participants_per_type(raw: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct participants per data type; repeats do not matter."""
    return (raw.groupBy("data_type")
               .agg(_distinct(F.col("participant_id"), bits).alias("n_participants_approx")))


def approx_metric_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of every numeric column of a daily table."""
    columns = numeric_columns(daily)
    long = metric_values(daily, columns, keep_nulls=True)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    found = (long.groupBy("variable").agg(q.alias("_q"))
                .select("variable", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                        F.col("_q")[2].alias("q3")))
    return every_variable(found, columns)


def approx_coverage(raw: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Exact rows and estimated distinct timestamps and UTC days per participant and type."""
    ms = F.col("unixTimestampInMs")
    return (raw.groupBy("participant_id", "data_type")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    _distinct(ms, bits).alias("n_unique_ts_approx"),
                    _distinct(F.unix_date(epoch_date(ms)), bits).alias("n_days_utc_approx")))
