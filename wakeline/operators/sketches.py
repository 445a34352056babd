"""Bounded-memory summaries: heavy hitters.

Distinct counts and quantiles use Spark's own sketches
(``approx_count_distinct``, ``percentile_approx``).  Heavy hitters use a
Misra-Gries summary expressed with DataFrame operations: every input task
summarises its rows into at most ``capacity`` counters per group, the
summaries are merged by key, and the merge is trimmed back to ``capacity``
counters.  The result undercounts each item by at most N / (capacity + 1)
where N is the group's row count (Agarwal et al., "Mergeable summaries",
2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _trim_summary(counts: DataFrame, group_cols: list[str], item: str,
                  count_col: str, capacity: int) -> DataFrame:
    """Keep the top ``capacity`` counters per group, each reduced by the next one.

    This is the Misra-Gries reduction: subtract the (capacity+1)-th largest
    counter from all counters and drop those that fall to zero or below.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(), F.col(item))
    ranked = counts.withColumn("__r", F.row_number().over(w))
    cut = F.max(F.when(F.col("__r") == capacity + 1, F.col(count_col))).over(Window.partitionBy(*group_cols))
    kept = ranked.withColumn(count_col, F.col(count_col) - F.coalesce(cut, F.lit(0)))
    return (kept.filter((F.col("__r") <= capacity) & (F.col(count_col) > 0))
                .select(*group_cols, item, count_col))


def misra_gries(df: DataFrame, group_col: str, item: str, capacity: int) -> DataFrame:
    """Merged Misra-Gries summary per ``group_col``: (group, item, count).

    Each Spark task's rows are first counted per (task, group, item) with a
    map-side aggregate, trimmed to ``capacity`` counters, then the task
    summaries are summed per (group, item) and trimmed again.
    """
    tagged = df.select(F.spark_partition_id().alias("__part"), group_col, item)
    local = tagged.groupBy("__part", group_col, item).agg(F.count(F.lit(1)).alias("__c"))
    local = _trim_summary(local, ["__part", group_col], item, "__c", capacity)
    merged = local.groupBy(group_col, item).agg(F.sum("__c").alias("__c"))
    return _trim_summary(merged, [group_col], item, "__c", capacity)


def heavy_hitters(df: DataFrame, group_col: str, item: str, min_share: float,
                  capacity: int, estimate_col: str = "estimate") -> DataFrame:
    """Items whose share of their group's rows may reach ``min_share``.

    An item is reported when its summary count is at least
    (min_share - 1/(capacity+1)) of the group's rows, so every item at or
    above ``min_share`` is reported and none below
    ``min_share - 1/(capacity+1)``.
    """
    summary = misra_gries(df, group_col, item, capacity)
    totals = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("__n"))
    slack = 1.0 / (capacity + 1)
    return (summary.join(totals, group_col)
                   .filter(F.col("__c") >= (min_share - slack) * F.col("__n"))
                   .select(group_col, item, F.col("__c").cast("long").alias(estimate_col)))
