"""Distinct counts over any range of days, from one stored summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.upsert import table_exists

# log2 of the registers: a standard error of about 0.4 %, 64 KB a day at most.
PRECISION = 16


def add_days(spark: SparkSession, path: str, rows: DataFrame, day: str, value: str) -> None:
    """Append a summary (``day``, ``sketch``) of the different ``value`` for each day that the table lacks."""
    if table_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(day), day, "left_anti")
    rows.groupBy(day).agg(F.hll_sketch_agg(value, PRECISION).alias("sketch")).write.mode("append").parquet(path)


def distinct_by_month_range(summaries: DataFrame, day: str) -> DataFrame:
    """(from_month, to_month, estimate) for all pairs of months with summaries.

    Days are merged into months first.  Ranges that begin in one month
    then grow month by month, so each adds one summary to the range before it.
    """
    months = summaries.groupBy(F.trunc(day, "month").alias("to_month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    first = F.min("to_month").over(Window.partitionBy())
    begun = months.withColumn("first", first).select("to_month", "sketch", F.explode(
        F.sequence("first", "to_month", F.expr("interval 1 month"))).alias("from_month"))
    begun = begun.join(months.select(F.col("to_month").alias("from_month")), "from_month", "left_semi")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return begun.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("estimate"))
