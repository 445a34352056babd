"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and skewed join
# partitions are split when a key holds far more rows than the others.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wakeline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession configured for the wakeline jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` must name a folder that the driver
    and all executors share; without it this raises, because a machine-local
    folder would scatter the files over the executors' own disks.  Only a
    local session (a laptop or a test), where everything runs on one machine,
    gets a fresh folder under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="wakeline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_made: list[str] = []


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's tables, inside the application's checkpoint folder.

    Each call returns a fresh path, so repeated runs never touch each other's
    output.  The folders made by this process are deleted when it ends, or
    earlier by :func:`discard`.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/tables/{name}-{uuid.uuid4().hex[:12]}"
    if not _made:
        atexit.register(_discard_all)
    _made.append(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`work_dir` made in this process; ignore any other."""
    if path not in _made:
        return
    _made.remove(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def _discard_all() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None and spark.sparkContext._jsc is not None:
        for path in list(_made):
            discard(spark, path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a Parquet table in shared storage and read it back.

    This cuts the lineage: an executor lost later costs a re-read of files,
    not a recomputation.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    A reliable checkpoint writes the data in a second pass over the plan;
    persisting first lets that pass read the cached blocks instead of
    recomputing the plan.  The cache is released once the checkpoint files
    exist, and the returned DataFrame reads from them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def compact_partitions(spark: SparkSession, rows: int, rows_per_partition: int = 100_000) -> int:
    """Partition count for a small state table of ``rows`` rows.

    Iterative jobs keep per-racer state of a few thousand rows; holding it
    in a handful of partitions avoids scheduling hundreds of near-empty
    tasks every round, and the count still grows with the state.
    """
    wanted = -(-max(rows, 1) // rows_per_partition)
    return max(1, min(spark.sparkContext.defaultParallelism, wanted))
