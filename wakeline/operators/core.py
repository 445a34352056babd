"""General DataFrame operators used by many jobs.

The central one is :func:`latest_by`: "for every key keep the row that is
greatest by some ordering".  It is written as a single grouped
``max(struct(order..., payload...))`` aggregate instead of a
``row_number()`` window.  The aggregate combines map-side before the
shuffle, so a key that holds a third of all rows is reduced to one row per
task before it moves, and the choice among rows tied on the ordering is
deterministic (the greatest remaining payload wins), which makes merges
order-independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (lexicographic).

    ``order`` entries are columns or expressions compared as a tuple, larger
    wins; wrap a value in ``-x`` to prefer the smallest.  Remaining ties are
    broken by the payload columns themselves, so the result is the same for
    any input order or partitioning.  Returns ``keys`` plus ``payload``
    (default: every other column).
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_fields = [_as_col(o).alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in payload]).alias("__best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in payload])


def competition_rank(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """Standard competition rank (1, 2, 2, 4) within ``partition``."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(*order))


def top_k_with_ties(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str) -> DataFrame:
    """Rows whose competition rank within ``partition`` is at most ``k``.

    Ties at the boundary are all kept, so a group can return more than k rows.
    """
    ranked = df.withColumn(rank_col, competition_rank(partition, order).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)


def mode_value(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Most frequent non-null ``value`` per ``keys``; ties go to the smallest.

    Counts are pre-aggregated per (keys, value) before the per-key choice,
    so the per-key step sees one row per distinct value only.
    """
    counts = (df.filter(F.col(value).isNotNull())
                .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n")))
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("__n")).alias("n"), F.col(value).alias("v"))).alias("__m"))
    return best.select(*keys, F.col("__m")["v"].alias(out))


def islands(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
            breaks: Column, island_col: str) -> DataFrame:
    """Number runs of consecutive rows: a new island starts where ``breaks`` holds.

    ``breaks`` may use ``F.lag`` over the same window.  The island number is
    the running count of breaks, starting at 1 for the first row.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    flagged = df.withColumn("__brk", F.when(breaks, 1).otherwise(0))
    return flagged.withColumn(
        island_col,
        F.sum("__brk").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    ).drop("__brk")


def share(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is zero or null."""
    n, d = _as_col(num), _as_col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def global_rank(df: DataFrame, value: str, rank_col: str, descending: bool = True,
                buckets: int = 64) -> DataFrame:
    """Competition rank of ``value`` over the whole DataFrame, without one task.

    Rows are range-bucketed by approximate quantiles of ``value`` (equal
    values always share a bucket), each bucket is ranked by its own window
    task, and a bucket's offset is the number of rows in the buckets before
    it.  Only the cut points and per-bucket counts, both bounded by
    ``buckets``, are combined centrally.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts_row = df.agg(F.percentile_approx(value, probs, 10_000).alias("c")).first()
    cuts = sorted(set(cuts_row["c"] or [])) if cuts_row else []
    v = F.col(value)
    cut_arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    if descending:
        bucket = F.size(F.filter(cut_arr, lambda c: c > v))
        order = v.desc()
    else:
        bucket = F.size(F.filter(cut_arr, lambda c: c < v))
        order = v.asc()
    tagged = df.withColumn("__bucket", bucket)
    sizes = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("__n")
    local = F.rank().over(Window.partitionBy("__bucket").orderBy(order))
    return (tagged.join(F.broadcast(offsets), "__bucket")
                  .withColumn(rank_col, (F.col("__off") + local).cast("int"))
                  .drop("__bucket", "__off"))
