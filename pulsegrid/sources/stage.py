"""Writing and reading stage tables as Parquet.

Each job stage is saved whole (overwriting an earlier run's output) and read
back by the next stage, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.columns import type_key


def write_stage(df: DataFrame, path: str) -> None:
    """Save a stage table, replacing any earlier one at ``path``."""
    df.write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables of several part files are."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def read_stage(spark: SparkSession, path: str, optional: bool = False) -> DataFrame | None:
    """Reload a stage table; an absent optional stage gives ``None``."""
    if optional and not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def with_type_key(df: DataFrame) -> DataFrame:
    return df.withColumn("type_key", type_key(F.col("data_type")))


def write_by_type(df: DataFrame, path: str) -> None:
    """Write one Parquet partition per data type, keyed by the sanitised type.

    Rows are gathered by type before writing, so each task writes few files;
    adaptive execution splits a type that is too large for one task.
    """
    keyed = with_type_key(df)
    (keyed.hint("rebalance", "type_key")
          .write.mode("overwrite").partitionBy("type_key").parquet(path))


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Put the finished folder ``staged`` in the place of the table at ``path``.

    Two renames, so readers never see half a table.  The replaced one stays
    beside it, with a suffix, until someone removes it.
    """
    jvm = spark.sparkContext._jvm
    new, old = (jvm.org.apache.hadoop.fs.Path(x) for x in (staged, path))
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(old.getParent())
    if fs.exists(old) and not fs.rename(old, jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}")):
        raise OSError(f"could not move the earlier table at {path}")
    if not fs.rename(new, old):
        raise OSError(f"could not move {staged} to {path}")


def type_partition_counts(df: DataFrame) -> DataFrame:
    """(data_type, type_key, n_rows) of a table about to be split by type."""
    return (with_type_key(df).groupBy("data_type", "type_key")
                             .agg(F.count(F.lit(1)).alias("n_rows")))
