"""Who meets and beats whom: circles of racers and the communities they race in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.graphs import communities, components, cycles_of_three
from ..session import materialize
from .base import RK, RaceData

UNPLACED = 7


def _participants(d: RaceData) -> DataFrame:
    """One row per race and racer who took part, with the place; unplaced racers come last."""
    return (d.raw("race_results").filter(R.is_start())
            .groupBy(*RK, "racer_id").agg(F.coalesce(F.min(R.place()), F.lit(UNPLACED)).alias("place")))


def _meetings(participants: DataFrame) -> DataFrame:
    """Every two participants ``x`` < ``y`` of each race with their places; a race has six boats."""
    boats = participants.groupBy(*RK).agg(F.array_sort(F.collect_list(F.struct("racer_id", "place"))).alias("boats"))
    one = boats.select("boats", F.posexplode("boats").alias("i", "one"))
    return one.select(F.col("one.racer_id").alias("x"), F.col("one.place").alias("x_place"), F.explode(
        F.slice("boats", F.col("i") + 2, F.lit(UNPLACED))).alias("other")).select(
            "x", "x_place", F.col("other.racer_id").alias("y"), F.col("other.place").alias("y_place"))


def racer_beat_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Trios of racers who beat each other in a circle, by races in which one finished ahead of the other."""
    ahead = F.signum(F.col("y_place") - F.col("x_place"))
    leads = (_meetings(_participants(RaceData(spark, root))).groupBy("x", "y")
             .agg(F.sum(ahead).cast("long").alias("lead")).filter("lead != 0"))
    trios = cycles_of_three(leads)
    return trios.withColumnsRenamed({"a": "racer_a", "b": "racer_b", "c": "racer_c",
                                     "ab": "lead_ab", "bc": "lead_bc", "ca": "lead_ca"})


RACER_BEAT_CYCLES_SQL = """
with p as (select race_date, venue_id, race_no, racer_id,
                  coalesce(min(case when trim(finish) in ('01', '02', '03', '04', '05', '06') then trim(finish)::int end), 7) place
           from race_results where trim(finish) not in ('K0', 'K1') group by all),
lead as (select a.racer_id x, b.racer_id y, sum(sign(b.place - a.place))::bigint n
         from p a join p b using (race_date, venue_id, race_no) where a.racer_id <> b.racer_id
         group by all having n > 0)
select a.x racer_a, b.x racer_b, c.x racer_c, a.n lead_ab, b.n lead_bc, c.n lead_ca
from lead a join lead b on b.x = a.y join lead c on c.x = b.y and c.y = a.x
where a.x < b.x and a.x < c.x
"""


def racer_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of racers who mostly race among themselves.

    The search for a grouping of high modularity begins with each racer's most frequent venue,
    kept apart where no chain of races links two racers.
    """
    starts = _participants(RaceData(spark, root)).transform(materialize)
    met = _meetings(starts).groupBy("x", "y").agg(F.count(F.lit(1)).alias("weight"))
    edges = (met.union(met.select("y", "x", "weight")).select(F.col("x").alias("a"), F.col("y").alias("b"), "weight")
             .transform(materialize))
    at_venue = starts.groupBy(F.col("racer_id").alias("node"), "venue_id").agg(F.count(F.lit(1)).alias("n"))
    home = at_venue.groupBy("node").agg(F.max(F.struct("n", (-F.col("venue_id")).alias("venue"))).alias("home"))
    linked = home.select("node", "home.venue").join(components(edges, home), "node")
    group = linked.groupBy("venue", "component").agg(F.min("node").alias("community"))
    start = linked.join(group, ["venue", "component"]).select("node", "community")
    found = communities(edges, start)
    members = F.count(F.lit(1)).over(Window.partitionBy("community"))
    return found.select(F.col("node").alias("racer_id"), "community", members.alias("members"))
