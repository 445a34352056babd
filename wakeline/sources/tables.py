"""Readers and writers for the racing tables.

A data root is a folder holding one Parquet dataset per feed, named
``<table>.parquet`` (a single file or a folder of part files).  Readers
apply the declared schema; writers produce tables partitioned by
``race_date`` so later jobs prune whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


# So many partitions of a table may a task write side by side, before it sorts the rest of its rows by partition.
OPEN_PARTITIONS = 50


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of one feed in ``folder`` as a stream.

    A feed stored as a folder ``<name>.parquet`` of part files, partitioned or
    not, is read from that folder; new parts are picked up by later
    micro-batches.  Otherwise ``file_glob`` selects the feed's files in
    ``folder`` by name (default: the feed's own ``<name>.parquet`` file).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob is None and is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", file_glob or f"{name}.parquet").parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever store holds it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def write_partitioned(df: DataFrame, path: str, partition_col: str = "race_date") -> DataFrame:
    """Write a table partitioned by one column and return it as stored.

    Only the partitions present in ``df`` are replaced.  Rebalancing puts each
    partition's rows into as few files as their size allows.
    """
    (df.hint("rebalance", F.col(partition_col)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_partitioned(df: DataFrame, path: str, partition_col: str = "race_date") -> None:
    """Append rows to a partitioned table, each task in the order in which its rows come.

    Spark would first sort all rows of a task by partition, which takes far more memory than the
    encoded rows of a few open files.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    usual = conf.get(setting)
    conf.set(setting, str(OPEN_PARTITIONS))
    try:
        df.write.mode("append").partitionBy(partition_col).parquet(path)
    finally:
        conf.set(setting, usual)
