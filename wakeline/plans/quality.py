"""Data quality: table profiles and cross-feed reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import racing as R
from ..sources.pages import distinct_odds
from .base import RK, RLK, RaceData

PROFILED_TABLES = ["venues", "racer_terms", "race_cards", "card_entries", "exhibitions",
                   "race_results", "race_reports", "payouts", "odds_snaps"]


# Columns of the odds feed that repeat together: a few thousand polls, prices or combinations
# stand for millions of rows.
PROFILE_GROUPS = {"odds_snaps": [["race_date", "venue_id", "race_no", "taken_at", "received_at"],
                                 ["bet_type", "combination"], ["odds", "odds_high"]]}


def profile_table(df: DataFrame, table_name: str, groups: list[list[str]] | None = None,
                  different: DataFrame | None = None) -> DataFrame:
    """Row count, repeated rows, and per-column null and distinct counts.

    Each of ``groups``, columns whose values repeat together, is first reduced to
    its distinct tuples with their numbers of rows; by default all columns form one group.  ``different``
    has the distinct rows of ``df``, if they are found in a better way than by grouping all rows.
    """
    parts = []
    for columns in groups or [df.columns]:
        tuples = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows"))
        per_column = F.array(*[F.struct(
            F.lit(c).alias("column_name"),
            F.sum(F.when(F.col(c).isNull(), F.col("__rows"))).alias("null_count"),
            F.count_distinct(c).alias("distinct_count")) for c in columns])
        totals = tuples.agg(F.sum("__rows").alias("rows"), F.count(F.lit(1)).alias("tuples"), per_column.alias("columns"))
        parts.append(totals.select("rows", "tuples", F.inline("columns")))
    distinct_rows = F.col("tuples")
    if groups:
        different = df.distinct() if different is None else different
        distinct_rows = different.agg(F.count(F.lit(1))).scalar()

    def count(c: str | F.Column) -> F.Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    return reduce(DataFrame.unionByName, parts).select(
        F.lit(table_name).alias("table_name"), "column_name", count("rows").alias("rows"),
        count(F.col("rows") - distinct_rows).alias("repeated_rows"),
        count("null_count").alias("null_count"), count("distinct_count").alias("distinct_count"))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every racing table: rows, repeats, nulls and distinct values per column."""
    d = RaceData(spark, root)
    different = {"odds_snaps": distinct_odds(d.odds())}
    return reduce(DataFrame.unionByName, [profile_table(d.raw(t), t, PROFILE_GROUPS.get(t), different.get(t))
                                          for t in PROFILED_TABLES])


def card_result_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Starts whose result racer differs from the valid card, and unmatched lines."""
    d = RaceData(spark, root)
    card = d.entries().select(*RLK, F.col("racer_id").alias("card_racer_id"))
    res = (d.results().groupBy(*RLK)
            .agg(F.collect_set("racer_id").alias("__ids"), F.min("racer_id").alias("__min")))
    races = d.results().select(*RK).distinct().withColumn("__race", F.lit(True))
    j = (res.join(card, RLK, "full")
            .join(races, RK, "left")
            .filter(F.col("__race")))
    differs = F.array_min(F.filter("__ids", lambda x: x != F.col("card_racer_id")))
    kind = (F.when(F.col("__ids").isNotNull() & F.col("card_racer_id").isNotNull()
                   & differs.isNotNull(), "racer_differs")
             .when(F.col("__ids").isNotNull() & F.col("card_racer_id").isNull(), "no_card")
             .when(F.col("__ids").isNull() & F.col("card_racer_id").isNotNull(), "no_result"))
    result_id = (F.when(kind == "racer_differs", differs)
                  .when(kind == "no_card", F.col("__min")))
    return (j.withColumn("kind", kind).filter(F.col("kind").isNotNull())
             .select(*RLK, "kind", "card_racer_id", result_id.alias("result_racer_id")))


CARD_RESULT_MISMATCH_SQL = """
with c1 as (select *, row_number() over (partition by race_date, venue_id, race_no, lane
                                         order by fetched_at desc, racer_id desc) rn from card_entries),
c as (select race_date, venue_id, race_no, lane, racer_id card_racer_id from c1 where rn = 1),
r as (select distinct * from race_results),
rl as (select race_date, venue_id, race_no, lane, min(racer_id) mn from r group by all),
races as (select distinct race_date, venue_id, race_no from r),
d as (select c.race_date, c.venue_id, c.race_no, c.lane, 'racer_differs' kind, c.card_racer_id,
             min(r.racer_id) result_racer_id
      from c join r using (race_date, venue_id, race_no, lane)
      where r.racer_id <> c.card_racer_id group by all),
nc as (select rl.race_date, rl.venue_id, rl.race_no, rl.lane, 'no_card' kind, null::bigint card_racer_id,
              rl.mn result_racer_id
       from rl anti join c using (race_date, venue_id, race_no, lane)),
nr as (select c.race_date, c.venue_id, c.race_no, c.lane, 'no_result' kind, c.card_racer_id,
              null::bigint result_racer_id
       from c semi join races using (race_date, venue_id, race_no)
       anti join rl using (race_date, venue_id, race_no, lane))
select * from d union all select * from nc union all select * from nr
"""


def _expected_combinations(placed: DataFrame) -> DataFrame:
    """Winning win, exacta and trifecta combinations implied by the placings.

    ``placed`` holds (race, lane, place) rows of placed boats.  Per race the
    lanes are collected (at most six) and the combinations are built with
    array functions: p1 <= p2 <= p3 are the three smallest places counted
    with multiplicity.
    """
    per = placed.groupBy(*RK).agg(
        F.array_sort(F.collect_list(F.struct("place", "lane"))).alias("__pl"))
    p = F.transform("__pl", lambda x: x["place"])
    p1, p2, p3 = F.element_at(p, 1), F.element_at(p, 2), F.element_at(p, 3)

    def lanes_at(pv):
        return F.transform(F.filter("__pl", lambda x: x["place"] == pv),
                           lambda x: x["lane"].cast("string"))

    a, b, c = lanes_at(p1), lanes_at(p2), lanes_at(p3)
    win = F.when(F.size("__pl") >= 1, a).otherwise(F.array().cast("array<string>"))
    exacta = F.flatten(F.transform(a, lambda x: F.transform(
        F.filter(b, lambda y: y != x), lambda y: F.concat(x, F.lit("-"), y))))
    exacta = F.when(F.size("__pl") >= 2, exacta).otherwise(F.array().cast("array<string>"))
    trifecta = F.flatten(F.flatten(F.transform(a, lambda x: F.transform(
        F.filter(b, lambda y: y != x), lambda y: F.transform(
            F.filter(c, lambda z: (z != x) & (z != y)),
            lambda z: F.concat(x, F.lit("-"), y, F.lit("-"), z))))))
    trifecta = F.when(F.size("__pl") >= 3, trifecta).otherwise(F.array().cast("array<string>"))
    return per.select(*RK, F.array_sort(F.array_distinct(win)).alias("win"),
                      F.array_sort(F.array_distinct(exacta)).alias("exacta"),
                      F.array_sort(F.array_distinct(trifecta)).alias("trifecta"))


def reconcile_winners(reports: DataFrame, results: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compare published win, exacta and trifecta winners with the finishing order.

    ``reports``: newest report per race; ``results``: distinct result rows;
    ``payouts``: distinct payouts with normalised bet type and combination.
    """
    races = reports.filter(F.col("status") == "final").select(*RK)
    placed = (results.withColumn("place", R.place())
                     .filter(F.col("place").isNotNull()).select(*RK, "lane", "place"))
    exp = _expected_combinations(placed)
    kinds = ["win", "exacta", "trifecta"]
    exp_long = exp.select(*RK, F.explode(F.array(*[
        F.struct(F.lit(k).alias("bet_type"), F.col(k).alias("expected")) for k in kinds])).alias("__e")
    ).select(*RK, "__e.bet_type", "__e.expected")
    pub = (payouts.filter(F.col("bet_type").isin(kinds))
                  .groupBy(*RK, "bet_type")
                  .agg(F.array_sort(F.collect_set("combination")).alias("published")))
    grid = races.select(*RK, F.explode(F.array(*[F.lit(k) for k in kinds])).alias("bet_type"))
    empty = F.array().cast("array<string>")
    j = (grid.join(exp_long, RK + ["bet_type"], "left")
             .join(pub, RK + ["bet_type"], "left")
             .withColumn("expected", F.coalesce("expected", empty))
             .withColumn("published", F.coalesce("published", empty)))
    return j.filter(F.col("expected") != F.col("published")).select(
        *RK, "bet_type", "expected", "published")


def payout_result_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Races whose published win, exacta or trifecta winners disagree with the results."""
    d = RaceData(spark, root)
    return reconcile_winners(d.reports(), d.results(), d.payouts())
