"""Dropping repeated samples from overlapping download batches.

Batches overlap, so one sample can arrive many times.  The kept row of a
sample key (participant, data type, epoch ms) is the first in read order:
batch folder, then file name, then line, strings compared by byte.

Plan shape: ``row_number() == 1`` over a window keyed by the sample key, on
rows already dealt by that key.  Otherwise Spark sorts every input split for
a top-1 per key before the shuffle; samples compress so well that one split
unpacks to gigabytes, and few of its rows repeat.  For the same reason the
rows keep to a fixed number of partitions: adaptive execution would merge them
until they are large in their compressed form.  Stored samples are counted
first, so that a larger study gets more partitions, not larger ones.  The key
includes the timestamp, so even a participant holding a large share of all
rows spreads over every shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import MEASURE_COLUMNS, MS_PER_MINUTE, floor_ms, nan_to_null

SAMPLE_KEY = ["participant_id", "data_type", "unixTimestampInMs"]
READ_ORDER = ["batch_folder", "source_file", "line_no"]
#: Rows that a task gets on average at most, if their number is known.
TASK_ROWS = 1_000_000


def deal_out(df: DataFrame, key: list[str], n_rows: int = 0) -> DataFrame:
    """Rows by ``key`` over all shuffle partitions, which Spark then leaves as they are.

    More partitions are made if ``n_rows``, the number of rows, asks for them.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, -(-n_rows // TASK_ROWS)), *key)


def first_in_read_order(df: DataFrame, key: list[str] = SAMPLE_KEY,
                        order: list[str] = READ_ORDER, dealt_by: list[str] | None = None,
                        n_rows: int = 0) -> DataFrame:
    """One row per ``key``: the smallest in ``order``; NULL keys group together.

    Rows, ``n_rows`` if known, are dealt out by ``dealt_by``, some columns of the key,
    or else by all of it.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (deal_out(df, dealt_by or key, n_rows).withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def null_nan_measures(df: DataFrame) -> DataFrame:
    """NaN in a measure column becomes NULL (R's ``is.na`` treats both alike)."""
    present = [c for c in MEASURE_COLUMNS if c in df.columns]
    return df.withColumns({c: nan_to_null(F.col(c)) for c in present})


def dedupe_observations(raw: DataFrame) -> DataFrame:
    """Kept samples: the first row per sample key in read order, whole.

    Rows of different data types never collapse.  Idempotent, and the result
    does not depend on storage order because the read order is a total order
    over distinct file lines.  ``raw`` is counted at once, which reads little of a
    stored table.
    """
    return null_nan_measures(first_in_read_order(raw, n_rows=raw.count()))


def kept_samples(raw: DataFrame, data_types: list[str] | None = None) -> DataFrame:
    """Kept samples, optionally of some data types only.

    Filtering the type first is equivalent (the type is part of the key) and
    lets Parquet skip row groups of other types.
    """
    if data_types is not None:
        raw = raw.filter(F.col("data_type").isin(data_types))
    return dedupe_observations(raw)


def with_minute(samples: DataFrame) -> DataFrame:
    """``samples`` with ``minute_ms``, their UTC minute, unless they have it already."""
    if "minute_ms" in samples.columns:
        return samples
    return samples.withColumn("minute_ms", floor_ms(F.col("unixTimestampInMs"), MS_PER_MINUTE))


def kept_by_minute(raw: DataFrame) -> DataFrame:
    """Kept samples with ``minute_ms``, dealt out and sorted by participant and minute.

    All copies of a sample share its minute, so one shuffle serves deduplication and
    whatever groups or joins the samples by (participant, minute) afterwards.
    """
    minute = ["participant_id", "minute_ms"]
    key = [*minute, *(c for c in SAMPLE_KEY if c not in minute)]
    return null_nan_measures(first_in_read_order(with_minute(raw), key, dealt_by=minute, n_rows=raw.count()))


def sample_agreement(raw: DataFrame) -> DataFrame:
    """Per sample key: its rows ``n`` and whether their measures disagree.

    NaN counts as NULL, which agrees with NULL only; copies agree if the least and the
    greatest set of measures are equal.  Few rows repeat within a split, so rows are
    dealt out by key and sorted there; no task keeps a group for every row of its split.
    """
    measures = F.struct(*[c for c in MEASURE_COLUMNS if c in raw.columns])
    return (deal_out(null_nan_measures(raw), SAMPLE_KEY, raw.count()).groupBy(*SAMPLE_KEY)
            .agg(F.count(F.lit(1)).alias("n"), (F.min(measures) != F.max(measures)).alias("differ"))
            .withColumn("differ", F.col("differ") & F.col("unixTimestampInMs").isNotNull()))


def dedupe_audit(raw: DataFrame) -> DataFrame:
    """Rows before and after dedup, and the number removed.

    Distinct keys are counted by a grouped count (all NULL timestamps of one
    participant and type form one key), which aggregates partially per split.
    """
    per_key = raw.groupBy(*SAMPLE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.agg(F.sum("n").cast("long").alias("n_rows_before"),
                        F.count(F.lit(1)).cast("long").alias("n_rows_after"))
                   .select(F.coalesce("n_rows_before", F.lit(0)).cast("long").alias("n_rows_before"),
                           "n_rows_after")
                   .withColumn("n_removed", F.col("n_rows_before") - F.col("n_rows_after")))
