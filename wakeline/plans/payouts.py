"""Payout analytics: summaries, upsets, top payouts and trifecta outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import competition_rank, latest_by, share, top_k_with_ties
from ..operators.sketches import heavy_hitters
from .base import RK, RaceData
from .loading import store

UPSET_YEN = 10_000


def payout_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and bet type: winners, mean, exact median and maximum payout.

    The median is exact: Spark's ``percentile`` aggregate keeps a count per
    distinct payout value, so a venue with many races is reduced map-side to
    its distinct amounts before the shuffle.
    """
    p = RaceData(spark, root).payouts()
    return (p.groupBy("venue_id", "bet_type")
             .agg(F.count(F.lit(1)).alias("winners"),
                  F.avg("payout_yen").alias("mean_yen"),
                  F.percentile("payout_yen", 0.5).alias("median_yen"),
                  F.max("payout_yen").alias("max_yen")))


PAYOUT_SUMMARY_SQL = """
with p as (select distinct * from payouts)
select venue_id, lower(trim(bet_type)) as bet_type, count(*) as winners,
       avg(payout_yen) as mean_yen, median(payout_yen) as median_yen,
       max(payout_yen) as max_yen
from p group by 1, 2
"""


def _trifecta_race_max(d: RaceData) -> DataFrame:
    tri = d.payouts().filter(F.col("bet_type") == "trifecta")
    return tri.groupBy(*RK).agg(F.max("payout_yen").alias("tri_max"))


def upset_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and month: share of races whose trifecta paid 10,000 yen or more."""
    races = _trifecta_race_max(RaceData(spark, root))
    return (races.withColumn("month", R.month_start())
                 .groupBy("venue_id", "month")
                 .agg(F.count(F.lit(1)).alias("races"),
                      F.sum(F.when(F.col("tri_max") >= UPSET_YEN, 1).otherwise(0))
                       .cast("long").alias("upsets"))
                 .withColumn("upset_share", share("upsets", "races")))


UPSET_RATE_SQL = """
with p as (select distinct * from payouts),
r as (select race_date, venue_id, race_no, max(payout_yen) m from p
      where lower(trim(bet_type)) = 'trifecta' group by all)
select venue_id, date_trunc('month', race_date)::date as month, count(*) as races,
       sum(case when m >= 10000 then 1 else 0 end)::bigint as upsets,
       sum(case when m >= 10000 then 1 else 0 end) / count(*) as upset_share
from r group by 1, 2
"""


def top_payouts(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest trifecta payouts per venue and year, ties included.

    A venue-year holds at most one row per race and winning combination,
    a bound set by the racing calendar rather than the data volume, so the
    ranking window over it stays small.
    """
    tri = (RaceData(spark, root).payouts()
           .filter(F.col("bet_type") == "trifecta")
           .withColumn("year", F.year("race_date")))
    top = top_k_with_ties(tri, ["venue_id", "year"], [F.col("payout_yen").desc()],
                          10, "payout_rank")
    return top.select("venue_id", "year", "race_date", "race_no", "combination",
                      "payout_yen", "popularity", "payout_rank")


TOP_PAYOUTS_SQL = """
with p as (select distinct * from payouts),
t as (select venue_id, year(race_date)::int as year, race_date, race_no, trim(combination) as combination,
             payout_yen, popularity,
             rank() over (partition by venue_id, year(race_date) order by payout_yen desc)::int as payout_rank
      from p where lower(trim(bet_type)) = 'trifecta')
select * from t where payout_rank <= 10
"""


def _trifecta_wins(d: RaceData) -> DataFrame:
    return d.payouts().filter(F.col("bet_type") == "trifecta")


def trifecta_outcome_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each trifecta combination won at each venue, with share and rank."""
    tri = _trifecta_wins(RaceData(spark, root))
    counts = tri.groupBy("venue_id", "combination").agg(F.count(F.lit(1)).alias("wins"))
    # At most 120 combinations per venue reach this window.
    w = Window.partitionBy("venue_id")
    return (counts.withColumn("share", F.col("wins") / F.sum("wins").over(w))
                  .withColumn("freq_rank",
                              competition_rank(["venue_id"], [F.col("wins").desc()]).cast("int")))


TRIFECTA_OUTCOME_FREQUENCY_SQL = """
with p as (select distinct * from payouts),
t as (select venue_id, trim(combination) c from p where lower(trim(bet_type)) = 'trifecta'),
c as (select venue_id, c as combination, count(*) as wins from t group by all)
select venue_id, combination, wins,
       wins / sum(wins) over (partition by venue_id) as share,
       rank() over (partition by venue_id order by wins desc)::int as freq_rank
from c
"""


def frequent_trifectas_approx(spark: SparkSession, root: str,
                              min_share: float = 0.02, capacity: int = 400) -> DataFrame:
    """Trifecta combinations winning at least ``min_share`` of a venue's trifectas.

    Counts come from a mergeable Misra-Gries summary with ``capacity``
    counters per venue: every estimate undercounts by at most
    N / (capacity + 1), so with the default capacity each estimate is within
    0.25% of the venue's trifecta count.  A combination is reported when its
    estimate plus that error bound reaches ``min_share``.
    """
    tri = _trifecta_wins(RaceData(spark, root))
    return heavy_hitters(tri, "venue_id", "combination", min_share, capacity,
                         estimate_col="est_wins")


def approx_payout_quantiles(spark: SparkSession, root: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile payouts per bet type.

    ``percentile_approx`` keeps a bounded quantile summary per bet type and
    merges summaries across tasks, so a bet type holding a third of the rows
    costs no more memory than any other; rank error is at most 1/accuracy.
    """
    p = RaceData(spark, root).payouts()
    q = F.percentile_approx("payout_yen", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("bet_type")
             .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
             .select("bet_type", "n",
                     F.col("q")[0].cast("long").alias("p50_yen"),
                     F.col("q")[1].cast("long").alias("p90_yen"),
                     F.col("q")[2].cast("long").alias("p99_yen")))


# -- loading -------------------------------------------------------------

_NOTATION = {
    "win": r"^[1-6]$",
    "place": r"^[1-6]$",
    "exacta": r"^[1-6]-[1-6]$",
    "quinella": r"^[1-6]=[1-6]$",
    "wide": r"^[1-6]=[1-6]$",
    "trifecta": r"^[1-6]-[1-6]-[1-6]$",
    "trio": r"^[1-6]=[1-6]=[1-6]$",
}


def _valid_combination() -> F.Column:
    """True when bet_type and combination follow the bet notation."""
    bt, c = F.col("bet_type"), F.col("combination")
    lanes = F.transform(F.split(c, "[-=]"), lambda x: x.try_cast("int"))
    shape = F.lit(False)
    for name, pattern in _NOTATION.items():
        shape = F.when(bt == name, c.rlike(pattern)).otherwise(shape)
    distinct = F.size(F.array_distinct(lanes)) == F.size(lanes)
    ascending = F.when(c.contains("="), lanes == F.array_sort(lanes)).otherwise(F.lit(True))
    return F.coalesce(shape & distinct & ascending, F.lit(False))


def clean_payouts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw payouts into (clean, quarantine).

    Repeated rows count once; bet types outside the seven pools and
    combinations that break the notation go to quarantine.  One clean row per
    race, bet type and combination remains (the greatest payout if they
    differ).
    """
    p = (raw.distinct()
            .withColumn("bet_type", R.bet_type())
            .withColumn("combination", F.trim("combination")))
    ok = _valid_combination()
    flagged = p.withColumn("__ok", ok)
    quarantine = flagged.filter(~F.col("__ok")).drop("__ok")
    good = flagged.filter(F.col("__ok")).drop("__ok")
    keys = RK + ["bet_type", "combination"]
    best = latest_by(good, keys, ["payout_yen", "popularity"], ["payout_yen", "popularity"])
    clean = (best.withColumn("lanes", F.transform(F.split("combination", "[-=]"),
                                                   lambda x: x.cast("int")))
                 .withColumn("return_ratio", F.col("payout_yen") / F.lit(100.0))
                 .select(*keys, "lanes", "payout_yen", "popularity", "return_ratio"))
    return clean, quarantine


def load_payouts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Validated payouts per race, bet type and winning combination; malformed rows are kept beside them."""
    return store(spark, "payouts", *clean_payouts(RaceData(spark, root).raw("payouts")), folder)
