"""Load the export tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "user_snapshots"
MESSAGES = "user_messages"
PAYMENTS = "user_payments"
LANDING = "landing_files"
EFFECTS = "metric_effects"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace the table ``name`` in ``folder`` and return it read back."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SNAPSHOTS)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYMENTS)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING)


def metric_effects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EFFECTS)


def spread(df: DataFrame, min_partitions: int | None = None,
           keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Spread a scan over the cluster when it yields too few input splits.

    A single large file or row group is read by one task; parsing it there
    would leave the other cores idle.  Only then are the rows redistributed,
    hashed on the row's file position (deterministic, no sort); a scan with
    enough splits is left untouched, so large inputs pay nothing.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        cols = [c for c in keys if c in df.columns]
        return df.repartition(target, *cols) if cols else df.repartition(target)
    return df
