"""Incremental sample stores: streaming upserts.

The deduplicated sample store is partitioned by participant (``person``, a
digest of the id) and UTC month.  Every update keeps, per sample key, the row
first in read order among the stored and incoming rows, so the store always
equals a full dedup of everything merged so far, in any arrival order, and
re-applying an update changes nothing.

Participants send their own files, so an update touches few of them and its
cost follows its own size, not that of the store.

Tables derived from the samples (hourly steps, minute wear, daily adherence)
are partitioned by participant too and recomputed only for the partitions an
update can change, from the store's rows of those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.functions.columns import epoch_date
from pulsegrid.operators import daily as M
from pulsegrid.operators import sleep as W
from pulsegrid.operators.dedupe import (READ_ORDER, SAMPLE_KEY, first_in_read_order,
                                        null_nan_measures)
from pulsegrid.sources.tables import SAMPLE_SCHEMA
from pulsegrid.streaming.store import overwrite_partitions, read_store, touched_filter, upsert

STORE_PARTITIONS = ["person", "month"]
SAMPLE_COLUMNS = [f.split()[0] for f in SAMPLE_SCHEMA.split(", ")]


def _keyed(df: DataFrame) -> DataFrame:
    """Add the partition columns; the letter keeps Spark from reading digests as numbers."""
    return (df.withColumn("person", F.concat(F.lit("p"), F.hex(F.xxhash64("participant_id"))))
              .withColumn("date_utc", epoch_date(F.col("unixTimestampInMs")))
              .withColumn("month", F.trunc("date_utc", "month")))


def _dedupe(rows: DataFrame) -> DataFrame:
    return first_in_read_order(rows, SAMPLE_KEY, READ_ORDER)


def upsert_samples(spark: SparkSession, store: str, incoming: DataFrame,
                   staging_root: str) -> list[Row]:
    """Merge raw sample rows into the store; return the touched (person, month)."""
    prepared = _keyed(null_nan_measures(incoming))
    return upsert(spark, store, prepared, STORE_PARTITIONS, _dedupe, staging_root)


def stored_samples(spark: SparkSession, store: str, columns: list[str] | None = None) -> DataFrame:
    """The store's rows with the sample columns (partition columns dropped)."""
    df = read_store(spark, store)
    if df is None:
        raise FileNotFoundError(f"no sample store at {store}")
    return df.select(*(columns or SAMPLE_COLUMNS))


# ------------------------------------------------------------- derived tables

def _touched_rows(spark: SparkSession, store: str, touched: list[Row], partitions: list[str] = STORE_PARTITIONS) -> DataFrame:
    return read_store(spark, store).filter(touched_filter(touched, partitions))


def refresh_hourly_steps(spark: SparkSession, store: str, touched: list[Row], out: str) -> None:
    """Recompute the hourly step rows of the touched participants and months."""
    steps = _touched_rows(spark, store, touched).filter(F.col("data_type") == M.STEP)
    hourly = M.hourly_steps(steps).withColumn("unixTimestampInMs", F.unix_millis("hour_start"))
    overwrite_partitions(out, _keyed(hourly).select(
        "participant_id", "hour_start", "date", "hourly_steps", "over_100_flag", *STORE_PARTITIONS), STORE_PARTITIONS)


def refresh_minute_wear(spark: SparkSession, store: str, touched: list[Row], out: str) -> None:
    """Recompute the raw wear of every observed minute of the touched participants and months."""
    minutes = W.minute_signals(_touched_rows(spark, store, touched)).withColumnRenamed("minute_ms", "unixTimestampInMs")
    overwrite_partitions(out, _keyed(minutes).select(
        "participant_id", F.timestamp_millis("unixTimestampInMs").alias("minute"), "wear_raw", *STORE_PARTITIONS), STORE_PARTITIONS)


def refresh_daily_adherence(spark: SparkSession, store: str, touched: list[Row], out: str,
                            cap_min: float = 5.0) -> None:
    """Recompute the adherence of the touched participants.

    A new BBI sample changes its own day and the gap of its predecessor,
    which may lie in any earlier month, so all of a participant's beats are read.
    """
    beats = _touched_rows(spark, store, touched, ["person"]).filter(F.col("data_type") == M.BBI)
    daily = M.daily_adherence(M.wear_intervals(beats, cap_min=cap_min)).withColumn("unixTimestampInMs", F.lit(None).cast("long"))
    overwrite_partitions(out, _keyed(daily).select(
        "participant_id", "date", "adherence_weartime_24hr", "adherence_weartimepc_24hr", "person"), ["person"])


# ------------------------------------------------------------------ streaming

def sample_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1,
                  file_glob: str | None = None) -> DataFrame:
    """Raw samples read as a stream from a folder of Parquet files.

    ``file_glob`` restricts the files picked up in the folder.
    """
    reader = (spark.readStream.schema(SAMPLE_SCHEMA)
                   .option("maxFilesPerTrigger", max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def start_sample_upserts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         derived: tuple[str, ...] = (), available_now: bool = True,
                         max_files_per_trigger: int = 1,
                         file_glob: str | None = None) -> StreamingQuery:
    """Stream raw samples into the deduplicated store and derived tables.

    ``out`` holds ``samples`` (the store) and any of ``hourly_steps``,
    ``minute_wear`` and ``daily_adherence`` named in ``derived``.  Progress
    is checkpointed in ``checkpoint``; every micro-batch update is
    idempotent, so a batch replayed after a failure changes nothing.
    """
    store = f"{out}/samples"
    staging = f"{out}/_staging"

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_samples(spark, store, batch, staging)
        if "hourly_steps" in derived:
            refresh_hourly_steps(spark, store, touched, f"{out}/hourly_steps")
        if "minute_wear" in derived:
            refresh_minute_wear(spark, store, touched, f"{out}/minute_wear")
        if "daily_adherence" in derived:
            refresh_daily_adherence(spark, store, touched, f"{out}/daily_adherence")

    writer = (sample_stream(spark, source, max_files_per_trigger, file_glob).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()
