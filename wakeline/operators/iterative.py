"""Iterative algorithms over DataFrames: PageRank and sequential rating rounds.

Iterations keep their state as a DataFrame and cut its lineage with
``checkpoint()`` into the session's shared checkpoint folder, so a lost
executor recomputes at most the iterations since the last checkpoint.
"""

from __future__ import annotations

import datetime as dt
import sys
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import compact_partitions, ensure_checkpoint_dir, materialize
from ..sources.upsert import table_exists
from .core import latest_by

# Grouped pandas functions below run on executors; ship them with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Rank tables up to this many nodes are broadcast to the edge scan; larger
# ones are joined by shuffling on the node id.
BROADCAST_NODES = 2_000_000


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_NODES else df


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tol: float = 1e-11, max_iter: int = 1000, check_every: int = 5) -> DataFrame:
    """PageRank of a weighted directed graph by distributed power iteration.

    ``edges``: (src, dst, weight); ``nodes``: (node).  Mass of nodes without
    out-edges is spread evenly over all nodes.  Returns (node, score) with
    scores summing to 1.  Iteration stops when the L1 change over
    ``check_every`` updates falls below ``tol``; an error tells if that takes
    more than ``max_iter`` updates.  Ranks are checkpointed at every check.

    That even spread raises all ranks by one common factor, so the updates leave
    it out, and the ranks are scaled to their sum once at the end.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").distinct().transform(materialize)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    parts = compact_partitions(spark, n)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("__W"))
    links = (edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
                  .join(out_w, "src")
                  .select("src", "dst", (F.col("weight") / F.col("__W")).alias("p"))
                  .transform(materialize))
    ranks = checked = nodes.withColumn("score", F.lit(1.0 / n)).repartition(parts, "node").transform(materialize)
    for i in range(1, max_iter + 1):
        flow = (links.join(_maybe_broadcast(ranks.withColumnRenamed("node", "src"), n), "src")
                     .groupBy("dst").agg(F.sum(F.col("p") * F.col("score")).alias("__in")))
        ranks = (nodes.join(flow.withColumnRenamed("dst", "node"), "node", "left")
                      .select("node", (F.lit((1.0 - damping) / n) + damping * F.coalesce("__in", F.lit(0.0)))
                              .alias("score")))
        if i % check_every == 0:
            ranks = ranks.repartition(parts, "node").transform(materialize)
            diff, total = (ranks.join(checked.withColumnRenamed("score", "__old"), "node")
                                .agg(F.sum(F.abs(F.col("score") - F.col("__old"))), F.sum("score")).first())
            checked = ranks
            if diff < tol * total:
                return ranks.withColumn("score", F.col("score") / F.lit(total))
    raise RuntimeError(f"PageRank did not converge in {max_iter} updates")


def _elo_race(before: list[float], places: list[float], k: float) -> list[float]:
    """Ratings after one race from those before it; unplaced boats have an infinite place."""
    if len(before) < 2:
        return before
    after = []
    for i, (mine, place) in enumerate(zip(before, places)):
        gain = 0.0
        for j, (other, theirs) in enumerate(zip(before, places)):
            if i != j:
                score = 0.5 if place == theirs else float(place < theirs)
                gain += score - 1.0 / (1.0 + 10.0 ** ((other - mine) / 400.0))
        after.append(mine + k / (len(before) - 1) * gain)
    return after


def _elo_days(pdf: pd.DataFrame, k: float, base: float) -> pd.DataFrame:
    """Apply the races of consecutive dates in order; return a ledger row per racer and date.

    Races have six boats, for which plain numbers are many times faster than arrays.
    """
    pdf = pdf.sort_values(["race_date", "race_no", "venue_id"], kind="mergesort")
    first = pdf.drop_duplicates("racer_id")
    rating = dict(zip(first["racer_id"], first["rating"].astype("float64").fillna(base)))
    races = dict(zip(first["racer_id"], first["races"].fillna(0).astype("int64")))
    peak = dict(zip(first["racer_id"], first["peak"].astype("float64").fillna(-np.inf)))
    ledger = []
    for day, starts in pdf.groupby("race_date", sort=True):
        before = {racer: rating[racer] for racer in starts["racer_id"]}
        starts = starts.dropna(subset=["race_no", "venue_id"])
        boats = zip(starts["race_no"], starts["venue_id"], starts["racer_id"],
                    starts["place"].astype("float64").fillna(np.inf))
        for _, race in groupby(boats, key=itemgetter(0, 1)):
            _, _, racers, places = zip(*race)
            for racer, after in zip(racers, _elo_race([rating[r] for r in racers], places, k)):
                rating[racer] = after
                races[racer] += 1
                peak[racer] = max(peak[racer], after)
        ledger.append(pd.DataFrame({
            "racer_id": list(before),
            "rating_before": list(before.values()),
            "rating_after": [rating[r] for r in before],
            "races": [races[r] for r in before],
            "peak": [peak[r] for r in before],
            "race_date": day,
        }))
    return pd.concat(ledger)


# Dates are run together up to this many starts: a few megabytes, and about two months of racing.
STARTS_PER_ROUND = 50_000


RATING_SCHEMA = "racer_id long, rating double, races long, peak double"
LEDGER_SCHEMA = ("racer_id long, rating_before double, rating_after double, races long, peak double, "
                 "race_date date")
_DAY_SCHEMA = LEDGER_SCHEMA.removesuffix(", race_date date")


def stored_date(spark: SparkSession, ratings: str) -> dt.date | None:
    """The last date whose ratings are stored under ``ratings``."""
    if not table_exists(spark, ratings):
        return None
    return spark.read.schema(f"{RATING_SCHEMA}, as_of date").parquet(ratings).agg(F.max("as_of")).first()[0]


def extend_elo_ledger(participants: DataFrame, folder: str, k: float = 32.0, base: float = 1500.0,
                      store_every: int = 1) -> DataFrame:
    """Sequential multi-player Elo, continued from stored ratings, many race dates in each Spark round.

    ``participants``: (race_date, venue_id, race_no, racer_id, place) with
    place null for unplaced boats, ideally stored in order of race_date so
    each round reads little more than its dates.  Within a date, races run in
    (race_no, venue_id) order.  A round takes consecutive dates with up to
    ``STARTS_PER_ROUND`` starts, and one date at least.  On a date of its own, each venue is an
    independent group updated in parallel, unless some racer appears at two venues.

    ``folder`` holds the ledger, one partition per date, and the ratings of
    all racers as of the end of every ``store_every``-th round and the last.  Only dates after the
    stored ratings are run.  A stopped run loses at most the dates since
    then: the next one writes them again.  Returns the whole ledger.
    """
    spark = participants.sparkSession
    ledger, ratings = f"{folder}/ledger", f"{folder}/ratings"
    done = stored_date(spark, ratings)
    new = participants.filter("race_date is not null" if done is None else F.col("race_date") > F.lit(done))
    per_racer = new.groupBy("race_date", "racer_id").agg(F.count_distinct("venue_id").alias("venues"),
                                                         F.count(F.lit(1)).alias("starts"))
    dates = per_racer.groupBy("race_date").agg(F.max("venues"), F.sum("starts")).orderBy("race_date").collect()
    rounds, size = [], 0
    for day, venues, starts in dates:
        if not rounds or size + starts > STARTS_PER_ROUND:
            rounds.append([])
            size = 0
        rounds[-1].append((day, venues))
        size += starts

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _elo_days(pdf, k, base)

    since = []     # ledger partitions written after the stored ratings
    for i, together in enumerate(rounds, start=1):
        days = [day for day, _ in together]
        current = _current_ratings(spark, ratings, done, ledger, since)
        races = participants.filter(F.col("race_date").between(days[0], days[-1])).join(current, "racer_id", "left")
        apart = len(together) == 1 and together[0][1] <= 1
        updated = races.groupBy((F.col("venue_id") if apart else F.lit(0)).alias("group")).applyInPandas(run, LEDGER_SCHEMA)
        # Each date becomes a file, so many tasks write them.
        (updated.repartition(spark.sparkContext.defaultParallelism, "race_date")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("race_date").parquet(ledger))
        since += days
        if i % store_every == 0 or i == len(rounds):
            (_current_ratings(spark, ratings, done, ledger, since)
             .write.mode("overwrite").parquet(f"{ratings}/as_of={days[-1]}"))
            done, since = days[-1], []
    if done is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def _current_ratings(spark: SparkSession, ratings: str, done: dt.date | None, ledger: str,
                     since: list[dt.date]) -> DataFrame:
    """Every racer's rating: the one stored as of ``done``, or a later one from the ledger."""
    stored = (spark.createDataFrame([], RATING_SCHEMA) if done is None
              else spark.read.schema(RATING_SCHEMA).parquet(f"{ratings}/as_of={done}"))
    if not since:
        return stored
    later = (spark.read.schema(_DAY_SCHEMA).parquet(*[f"{ledger}/race_date={day}" for day in since])
                  .select("racer_id", F.col("rating_after").alias("rating"), "races", "peak"))
    # A racer's count of races only grows, so the greatest is the latest.
    return latest_by(stored.unionByName(later), ["racer_id"], ["races"])
