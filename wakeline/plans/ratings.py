"""Racer strength ratings from finishing orders: Elo, PageRank, Plackett-Luce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import global_rank, latest_by
from ..operators.iterative import _maybe_broadcast, extend_elo_ledger, pagerank, stored_date
from ..session import compact_partitions, ensure_checkpoint_dir, materialize, stored, work_dir
from .base import RK, RaceData


def participants(d: RaceData) -> DataFrame:
    """Distinct result rows of boats that took part (not K0/K1), with their place."""
    return (d.results().filter(R.is_start())
             .select(*RK, "lane", "racer_id", R.place().alias("place")))


def update_elo_ledger(spark: SparkSession, root: str, folder: str | None = None, k: float = 32.0) -> DataFrame:
    """Bring the Elo ledger in ``folder`` up to date with the results; by default, start a new one.

    The participants of the dates after the stored ratings are first written as a table
    in order of race date, so that each sequential round skips most of the others' rows.
    """
    folder = folder or work_dir(spark, "elo")
    boats = participants(RaceData(spark, root))
    done = stored_date(spark, f"{folder}/ratings")
    if done is not None:
        boats = boats.filter(F.col("race_date") > F.lit(done))
    boats = boats.repartitionByRange("race_date").sortWithinPartitions("race_date")
    return extend_elo_ledger(stored(boats, "elo_participants"), folder, k=k)


def racer_elo_ledger(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every racer's Elo rating before and after each race day, continued from the stored ratings."""
    ledger = update_elo_ledger(spark, root, folder)
    return ledger.select("racer_id", "race_date", "rating_before", "rating_after", "races")


def racer_elo_ratings(spark: SparkSession, root: str, folder: str | None = None, k: float = 32.0) -> DataFrame:
    """Sequential multi-player Elo ratings built from every race's finishing order."""
    ledger = update_elo_ledger(spark, root, folder, k)
    last = latest_by(ledger, ["racer_id"], ["race_date"], ["race_date", "rating_after", "races", "peak"])
    return last.select("racer_id", F.col("rating_after").alias("rating"), "races", "peak",
                       F.col("race_date").alias("last_race_date"))


def beat_edges(parts: DataFrame) -> DataFrame:
    """Edges loser -> winner, one per race and beaten pair.

    A beats B when A is placed and B is placed lower or unplaced.  The
    self-join on the race key pairs at most six boats per race.
    """
    a = parts.select(*RK, F.col("racer_id").alias("dst"), F.col("place").alias("pa"))
    b = parts.select(*RK, F.col("racer_id").alias("src"), F.col("place").alias("pb"))
    beats = F.col("pa").isNotNull() & (F.col("pb").isNull() | (F.col("pa") < F.col("pb")))
    return (a.join(b, RK).filter(beats & (F.col("src") != F.col("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def racer_beat_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank over the graph where every defeated racer points to the racer who beat them."""
    parts = participants(RaceData(spark, root))
    edges = beat_edges(parts)
    nodes = parts.select(F.col("racer_id").alias("node"))
    ranks = pagerank(edges, nodes, damping=0.85)
    scores = ranks.select(F.col("node").alias("racer_id"), "score")
    return global_rank(scores, "score", "score_rank")


def plackett_luce_strengths(spark: SparkSession, root: str, iterations: int = 1000,
                            prior_shape: float = 2.0, prior_rate: float = 1.0,
                            tol: float = 1e-6, check_every: int = 3) -> DataFrame:
    """Racer strengths maximising the Plackett-Luce likelihood of finishing orders.

    Each race is a sequence of choices: the winner is chosen from all
    starters, second place from those left, and so on; unplaced boats are
    never chosen.  Strengths are fitted with the minorise-maximise update
    of Hunter (2004) under a Gamma(prior_shape, prior_rate) prior, which keeps
    racers who never beat anyone at a finite strength:

        gamma_i = (wins_i + shape - 1) / (sum over choices i took part in of
                  1 / (sum of gamma over the boats still in) + rate)

    Every update is a join of the starts with the current strengths, two
    running sums inside each race (six rows at most) and a grouped sum per
    racer.  The likelihood doesn't depend on the strengths' common scale, so
    every ``check_every`` updates, when the strengths are checkpointed, they also get the
    scale that the prior likes best, a mean of (shape - 1) / rate.  The result is
    scaled to geometric mean 1.  An error tells if the strengths still move by more
    than ``tol`` between checkpoints after ``iterations`` updates.
    """
    d = RaceData(spark, root)
    ensure_checkpoint_dir(spark)
    parts = participants(d)
    order = Window.partitionBy(*RK).orderBy(F.col("place").asc_nulls_last(), "lane", "racer_id")
    staged = (parts.withColumn("pos", F.row_number().over(order))
                   .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*RK)))
                   .withColumn("chosen", F.col("place").isNotNull() & (F.col("pos") < F.col("n")))
                   .select(*RK, "racer_id", "pos", "n", "chosen")
                   .transform(materialize))
    wins = staged.groupBy("racer_id").agg(
        F.sum(F.when(F.col("chosen"), 1).otherwise(0)).alias("stage_wins"),
        F.count(F.lit(1)).alias("races"))
    wins = wins.transform(materialize)
    n_racers = wins.count()
    strength = checked = wins.select("racer_id", F.lit(1.0).alias("gamma")).transform(materialize)
    suffix = Window.partitionBy(*RK).orderBy(F.col("pos").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    prefix = Window.partitionBy(*RK).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    for i in range(1, iterations + 1):
        j = staged.join(_maybe_broadcast(strength, n_racers), "racer_id")
        j = (j.withColumn("__S", F.sum("gamma").over(suffix))
              .withColumn("__inv", F.when(F.col("chosen"), 1.0 / F.col("__S")).otherwise(0.0))
              .withColumn("__den", F.sum("__inv").over(prefix)))
        # An unplaced boat stays in the set for every choice made in its race.
        den = j.groupBy("racer_id").agg(F.sum("__den").alias("__den"))
        strength = (wins.join(den, "racer_id")
                        .select("racer_id", ((F.col("stage_wins") + prior_shape - 1)
                                             / (F.col("__den") + prior_rate)).alias("gamma")))
        if i % check_every == 0:
            strength = strength.repartition(compact_partitions(spark, n_racers), "racer_id").transform(materialize)
            mean = strength.agg(F.avg("gamma")).first()[0]
            if mean is None:
                break
            strength = strength.withColumn("gamma", F.col("gamma") / F.lit(mean * prior_rate / (prior_shape - 1)))
            change = (strength.join(checked.withColumnRenamed("gamma", "__old"), "racer_id")
                              .agg(F.max(F.abs(F.log(F.col("gamma") / F.col("__old"))))).first()[0])
            checked = strength
            if change < tol:
                break
    else:
        raise RuntimeError(f"strengths did not converge in {iterations} updates")
    middle = strength.agg(F.exp(F.avg(F.log("gamma")))).scalar()
    strength = strength.select("racer_id", (F.col("gamma") / middle).alias("gamma"))
    out = strength.join(wins, "racer_id")
    fitted = out.select("racer_id", F.col("gamma").alias("strength"),
                        F.log("gamma").alias("log_strength"), "races", "stage_wins")
    return global_rank(fitted, "strength", "strength_rank")
