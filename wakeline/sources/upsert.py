"""Partition-level upserts into Parquet tables.

A batch of new rows is merged with the rows already stored for the
partitions it touches, and only those partitions are replaced.  The merged
rows are first written to a folder beside the table, ``<table>_pending``.  If
a run stops while it replaces partitions, the next upsert finishes that
replacement before it begins its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .tables import write_partitioned


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def touched_partitions(stored: DataFrame, batch: DataFrame,
                       partition_col: str = "race_date") -> DataFrame:
    """The stored rows of the partitions that ``batch`` touches.

    A batch touches few dates, so their values are read first and filter the
    scan: only those partitions' files are opened.
    """
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    touched = F.col(partition_col).isin([v for v in values if v is not None])
    return stored.filter(touched | F.col(partition_col).isNull() if None in values else touched)


def upsert_partitions(spark: SparkSession, path: str, batch: DataFrame,
                      merge: Callable[[DataFrame], DataFrame],
                      partition_col: str = "race_date") -> None:
    """Merge ``batch`` into the table at ``path``, rewriting touched partitions only.

    ``merge`` receives the union of stored and new rows of those partitions
    and returns the rows to keep; it must be idempotent and independent of
    row order so that re-running a batch, or running batches in any order,
    leaves the same table.
    """
    finish_upsert(spark, path, partition_col)
    columns = batch.columns
    if table_exists(spark, path):
        stored = touched_partitions(spark.read.parquet(path).select(*columns), batch, partition_col)
        combined = stored.unionByName(batch)
    else:
        combined = batch
    merge(combined).select(*columns).write.mode("overwrite").parquet(f"{path}_pending")
    finish_upsert(spark, path, partition_col)


def finish_upsert(spark: SparkSession, path: str, partition_col: str = "race_date") -> None:
    """Bring merged partitions that are written in full, but not yet marked as applied, into the table."""
    written, applied = (spark._jvm.org.apache.hadoop.fs.Path(f"{path}_pending/{mark}")
                        for mark in ("_SUCCESS", "_APPLIED"))
    fs = written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(written) or fs.exists(applied):
        return
    if table_exists(spark, f"{path}_pending"):
        write_partitioned(spark.read.parquet(f"{path}_pending"), path, partition_col)
    fs.createNewFile(applied)
