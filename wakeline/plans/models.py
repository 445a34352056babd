"""Learned models: win probabilities, finishing order, styles, motors and value bets.

All models are trained with Spark MLlib on DataFrames (distributed
gradient aggregation), never by collecting rows to the driver.

The win model uses only what a bettor knows before betting closes:

* the starting lane;
* the market: the as-of-deadline win odds turned into implied probabilities
  normalised within the race;
* the card: the racer's national win rate and class;
* the exhibition: the boat's exhibition time standardised within the race;
* history: each lane's win share in the training races.

Races on the last 20% of race dates (rounded up) are held out for testing;
everything learned from results uses earlier races only.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import competition_rank, share
from ..session import ensure_checkpoint_dir, materialize
from .base import RK, RLK, RaceData
from .odds import asof_deadline_odds

# Racer classes from strongest to weakest, scored 4..1.
CLASS_SCORE = {"A1": 4, "A2": 3, "B1": 2, "B2": 1}
FEATURES = ["lane_1", "lane_2", "lane_3", "lane_4", "lane_5", "lane_6", "market_logq",
            "market_missing", "national_win_rate", "class_score", "exhibition_z",
            "lane_logshare"]


def test_cutoff(d: RaceData, test_share: float = 0.2):
    """First race date of the held-out set: the last ceil(share) of dates with results.

    Only the count of dates and the cutoff itself reach the driver; the
    top-k dates are found by Spark.
    """
    dates = d.results().select("race_date").distinct()
    n = dates.count()
    if n == 0:
        return None
    k = max(1, math.ceil(test_share * n))
    return dates.orderBy(F.col("race_date").desc()).limit(k).agg(F.min("race_date")).first()[0]


def boat_features(d: RaceData, cutoff, programmed: DataFrame | None = None) -> DataFrame:
    """One row per start (result not K0/K1) with pre-race features, label and split.

    ``programmed`` (race and lane) names the boats of the test races instead, where
    their results must not be known; they have no label.
    """
    res = (d.results().filter(R.is_start())
             .select(*RLK, "racer_id", R.is_win().cast("int").alias("label"))
             .groupBy(*RLK).agg(F.max("label").alias("label")))
    res = res.withColumn("is_test", F.col("race_date") >= F.lit(cutoff))
    if programmed is not None:
        later = programmed.filter(F.col("race_date") >= F.lit(cutoff)).withColumn("is_test", F.lit(True))
        res = res.filter(~F.col("is_test")).unionByName(later, allowMissingColumns=True)
    # Market: as-of-deadline win odds -> implied probabilities within the race.
    win = (asof_deadline_odds(d, ["win"]).filter(F.col("odds") > 0)
           .select(*RK, F.col("combination").try_cast("int").alias("lane"),
                   (1.0 / F.col("odds")).alias("__inv")))
    win = win.withColumn("__q", F.col("__inv") / F.sum("__inv").over(Window.partitionBy(*RK)))
    card = d.entries().select(*RLK, "national_win_rate",
                              F.upper(F.trim("racer_class")).alias("__cls"))
    ex = d.exhibitions().select(*RLK, "exhibition_time")
    w_race = Window.partitionBy(*RK)
    ex = ex.withColumn("exhibition_z", F.when(
        F.stddev_pop("exhibition_time").over(w_race) > 0,
        (F.col("exhibition_time") - F.avg("exhibition_time").over(w_race))
        / F.stddev_pop("exhibition_time").over(w_race)))
    train = res.filter(~F.col("is_test"))
    lane_share = (train.groupBy("lane").agg(F.avg("label").alias("__ls")))
    cls = F.lit(None).cast("int")
    for name, score in CLASS_SCORE.items():
        cls = F.when(F.col("__cls") == name, F.lit(score)).otherwise(cls)
    j = (res.join(win.select(*RLK, "__q"), RLK, "left")
            .join(card, RLK, "left")
            .join(ex.select(*RLK, "exhibition_z"), RLK, "left")
            .join(F.broadcast(lane_share), "lane", "left"))
    out = j
    for i in range(1, 7):
        out = out.withColumn(f"lane_{i}", (F.col("lane") == i).cast("double"))
    return (out.withColumn("market_missing", F.col("__q").isNull().cast("double"))
               .withColumn("market_logq", F.log(F.coalesce(F.col("__q"), F.lit(1.0 / 6))))
               .withColumn("national_win_rate", F.coalesce("national_win_rate", F.lit(5.0)))
               .withColumn("class_score", F.coalesce(cls, F.lit(2)).cast("double"))
               .withColumn("exhibition_z", F.coalesce("exhibition_z", F.lit(0.0)))
               .withColumn("lane_logshare",
                           F.log(F.greatest(F.coalesce("__ls", F.lit(1.0 / 6)), F.lit(1e-3))))
               .select(*RLK, "label", "is_test", *FEATURES))


def _fit_and_score(d: RaceData, programmed: DataFrame | None = None) -> DataFrame:
    ensure_checkpoint_dir(d.spark)
    cutoff = test_cutoff(d)
    if cutoff is None:
        return d.spark.createDataFrame(
            [], "race_date date, venue_id int, race_no int, lane int, win_prob double")
    feats = boat_features(d, cutoff, programmed).transform(materialize)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    data = vec.transform(feats)
    train = data.filter(~F.col("is_test"))
    test = data.filter(F.col("is_test"))
    w = Window.partitionBy(*RK)
    labels = train.agg(F.countDistinct("label")).first()[0]
    if labels < 2:
        # No earlier races (or no winners) to learn from: fall back on the
        # market's implied probabilities, uniform where a boat has no odds.
        scored = test.withColumn("__p", F.exp("market_logq"))
        return scored.select(*RLK, (F.col("__p") / F.sum("__p").over(w)).alias("win_prob"))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200,
                               regParam=0.02, elasticNetParam=0.0).fit(train)
    scored = model.transform(test).withColumn("__p", vector_to_array("probability")[1])
    return scored.select(*RLK, (F.col("__p") / F.sum("__p").over(w)).alias("win_prob"))


def win_probability_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out win probabilities per boat, summing to one within each race."""
    return _fit_and_score(RaceData(spark, root))


def finish_order_ranker(spark: SparkSession, root: str) -> DataFrame:
    """Predicted finishing order of held-out races: boats ranked by win probability."""
    probs = _fit_and_score(RaceData(spark, root))
    w = Window.partitionBy(*RK).orderBy(F.col("win_prob").desc(), F.col("lane"))
    return probs.select(*RLK, F.row_number().over(w).cast("int").alias("predicted_rank"))


# Winning techniques named in race reports, in their conventional order:
# escape from lane 1, cut inside, overtake outside, overtake-and-cut,
# pass later in the race, win through others' mishap.
TECHNIQUES = ["逃げ", "差し", "まくり", "まくり差し", "抜き", "恵まれ"]
TECHNIQUE_COLUMNS = ["escape", "cut_in", "overtake", "overtake_cut", "late_pass", "fortunate"]


def racer_style_clusters(spark: SparkSession, root: str, k: int = 4,
                         min_starts: int = 1, seed: int = 7) -> DataFrame:
    """Riding styles: racers clustered by winning course, technique and start timing.

    Features per racer: share of starts won from each course 1-6, share of
    wins by each technique, mean start timing and win rate.  Clusters come
    from MLlib k-means on standardised features.
    """
    d = RaceData(spark, root)
    ensure_checkpoint_dir(spark)
    res = d.results().filter(R.is_start())
    tech = d.reports().select(*RK, F.trim("technique").alias("technique"))
    wins = res.filter(R.is_win()).join(tech, RK, "left")
    per = (res.groupBy("racer_id")
              .agg(F.count(F.lit(1)).alias("starts"),
                   F.sum(R.is_win().cast("int")).alias("wins"),
                   F.avg(R.plain_start_seconds("start_timing")).alias("avg_start"),
                   *[F.sum(((F.col("course") == c) & R.is_win()).cast("int")).alias(f"__c{c}")
                     for c in range(1, 7)])
              .filter(F.col("starts") >= min_starts))
    tw = (wins.groupBy("racer_id")
              .agg(*[F.sum((F.col("technique") == t).cast("int")).alias(f"__t{i}")
                     for i, t in enumerate(TECHNIQUES)]))
    # A racer without a readable start timing keeps a null here, filled below.
    j = per.join(tw, "racer_id", "left").fillna(0, [c for c in (*per.columns, *tw.columns) if c.startswith("__")])
    cols = []
    for c in range(1, 7):
        j = j.withColumn(f"course{c}_win_share", F.col(f"__c{c}") / F.col("starts"))
        cols.append(f"course{c}_win_share")
    for i, name in enumerate(TECHNIQUE_COLUMNS):
        j = j.withColumn(f"{name}_share", F.coalesce(share(f"__t{i}", "wins"), F.lit(0.0)))
        cols.append(f"{name}_share")
    j = (j.withColumn("win_rate", F.col("wins") / F.col("starts"))
          .withColumn("avg_start", F.coalesce("avg_start", F.lit(0.17))))
    cols += ["win_rate", "avg_start"]
    j = j.transform(materialize)
    n = j.count()
    if n == 0:
        return j.select("racer_id", F.lit(0).alias("style"), "starts", "wins", "win_rate",
                        "avg_start", *[f"{t}_share" for t in TECHNIQUE_COLUMNS])
    data = VectorAssembler(inputCols=cols, outputCol="__raw").transform(j)
    data = StandardScaler(inputCol="__raw", outputCol="features", withMean=True,
                          withStd=True).fit(data).transform(data)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="style").fit(data)
    out = model.transform(data)
    return out.select("racer_id", F.col("style").cast("int").alias("style"), "starts", "wins",
                      "win_rate", "avg_start", *[f"{t}_share" for t in TECHNIQUE_COLUMNS])


def motor_effect_estimates(spark: SparkSession, root: str, iterations: int = 500,
                           shrinkage: float = 10.0, tol: float = 1e-3) -> DataFrame:
    """Each motor's effect on points per start, separated from its racers' skill.

    An additive model points = mean + racer + motor is fitted by
    backfitting: motor effects are the shrunken mean residual after racer
    effects, racer effects the shrunken mean residual after motor effects.
    ``shrinkage`` counts as that many more starts: a motor's have no effect, and
    a racer's score the handbook's published win rates (points per start)
    relative to their mean.  A motor is a (venue, year, motor number).
    Fitting ends when no motor effect moves by more than ``tol`` points; an error
    tells if that takes more than ``iterations`` updates.
    """
    d = RaceData(spark, root)
    ensure_checkpoint_dir(spark)
    motors = d.entries().select(*RLK, "motor_no")
    starts = (d.starts().join(motors, RLK)
               .select("racer_id", "venue_id", F.year("race_date").alias("year"), "motor_no",
                       R.term_of_date().alias("term"), F.col("points").cast("double").alias("pts"))
               .transform(materialize))
    mu = starts.agg(F.avg("pts")).first()[0] or 0.0
    hb = d.raw("racer_terms").filter(R.is_valid_term()).withColumn("term", R.clean_term())
    pub = hb.groupBy("racer_id", "term").agg(F.max("win_rate").alias("__wr"))
    mean_wr = pub.agg(F.avg("__wr")).first()[0] or mu
    racer = (starts.select("racer_id", "term").distinct()
                   .join(pub, ["racer_id", "term"], "left")
                   .groupBy("racer_id")
                   .agg(F.coalesce(F.avg("__wr") - F.lit(mean_wr), F.lit(0.0)).alias("published"))
                   .withColumn("r_eff", F.col("published"))
                   .transform(materialize))
    published = racer.select("racer_id", "published")
    mkey = ["venue_id", "year", "motor_no"]
    motor = None
    for _ in range(iterations):
        m = (starts.join(racer, "racer_id")
                   .groupBy(*mkey)
                   .agg((F.sum(F.col("pts") - mu - F.col("r_eff"))
                         / (F.count(F.lit(1)) + shrinkage)).alias("m_eff"))
                   .transform(materialize))
        racer = (starts.join(m, mkey)
                       .groupBy("racer_id")
                       .agg(F.sum(F.col("pts") - mu - F.col("m_eff")).alias("residual"),
                            F.count(F.lit(1)).alias("n"))
                       .join(published, "racer_id")
                       .select("racer_id", ((F.col("residual") + shrinkage * F.col("published"))
                                            / (F.col("n") + shrinkage)).alias("r_eff"))
                       .transform(materialize))
        moved = None if motor is None else (
            m.join(motor.withColumnRenamed("m_eff", "previous"), mkey)
             .agg(F.coalesce(F.max(F.abs(F.col("m_eff") - F.col("previous"))), F.lit(0.0))).first()[0])
        motor = m
        if moved is not None and moved <= tol:
            break
    else:
        raise RuntimeError(f"motor effects did not converge in {iterations} updates")
    summary = (starts.groupBy(*mkey)
                     .agg(F.count(F.lit(1)).alias("starts"), F.avg("pts").alias("avg_points")))
    out = summary.join(motor, mkey)
    return out.select(*mkey, "starts", "avg_points", F.col("m_eff").alias("motor_effect"),
                      competition_rank(["venue_id", "year"], [F.col("m_eff").desc()])
                      .cast("int").alias("motor_rank"))


def value_bet_selection(spark: SparkSession, root: str, bankroll_yen: int = 10_000,
                        kelly_fraction: float = 0.5, min_edge: float = 0.05) -> DataFrame:
    """Win bets and stakes for held-out races from model probabilities and deadline odds.

    The boats are those of the programme that have odds at the deadline, so
    results of these races decide returns, never bets.  A lane is bet when p * odds
    exceeds 1 + ``min_edge``.  Only one boat of a race can win, so its bets are staked together:
    each gets the share p - r / odds of a per-race bankroll, the Kelly stake for outcomes
    that exclude each other, times ``kelly_fraction``, in whole 100-yen units.  r is
    what the race leaves per yen if no bet wins: (1 - sum of p) / (1 - sum of 1 / odds).
    Each bet's return comes from the published win payout; the stake on a boat that
    started early or late, or not at all, is refunded.
    """
    d = RaceData(spark, root)
    odds = (asof_deadline_odds(d, ["win"]).filter(F.col("odds") > 1)
            .select(*RK, F.col("combination").try_cast("int").alias("lane"), "odds"))
    offered = d.entries().select(*RLK).join(odds, RLK)
    bets = (_fit_and_score(d, offered.select(*RLK)).join(offered, RLK)
            .withColumn("expected_value", F.col("win_prob") * F.col("odds"))
            .filter(F.col("expected_value") > 1 + min_edge))
    race = Window.partitionBy(*RK)
    lost, covered = 1 - F.sum("win_prob").over(race), 1 - F.sum(1 / F.col("odds")).over(race)
    left = F.when(covered > 0, F.greatest(lost, F.lit(0.0)) / covered).otherwise(0.0)
    kelly = (F.col("win_prob") - left / F.col("odds")) * kelly_fraction
    stake = F.floor(kelly * bankroll_yen / 100) * 100
    bets = bets.withColumn("stake_yen", stake.cast("long")).filter("stake_yen > 0")
    pays = (d.payouts().filter(F.col("bet_type") == "win")
              .select(*RK, F.col("combination").try_cast("int").alias("lane"), "payout_yen")
              .groupBy(*RLK).agg(F.max("payout_yen").alias("__pay")))
    refunded = (d.results().filter(F.trim("finish").isin("F", "L", "K0", "K1"))
                 .select(*RLK, F.lit(100).alias("__refund")).distinct())
    out = bets.join(pays, RLK, "left").join(refunded, RLK, "left")
    ret = F.coalesce("__pay", "__refund", F.lit(0)) * F.col("stake_yen") / 100
    return out.select(*RLK, "win_prob", "odds", "expected_value", "stake_yen",
                      ret.cast("long").alias("return_yen"))
