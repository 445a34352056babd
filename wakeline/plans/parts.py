"""Engine parts: how long they last and which are replaced together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .base import RLK, RaceData
from .form import MOTOR, programmed_boats, replaced_parts


def part_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier curve of each engine part, in outings of its motor until it is replaced again.

    A part still in use when its motor's season ends counts as at risk up to
    then.  Windows cover one motor's season, or one part's lengths within a season.
    """
    d = RaceData(spark, root)
    exhibitions = d.raw("exhibitions")
    season = Window.partitionBy(*MOTOR)
    order = season.orderBy("race_date", "race_no", "lane")
    outings = (exhibitions.select(*RLK).distinct()
               .join(programmed_boats(d).select(*RLK, "motor_no"), RLK).filter("motor_no is not null")
               .join(replaced_parts(exhibitions), RLK, "left").withColumn("year", F.year("race_date"))
               .withColumns({"n": F.row_number().over(order), "last": F.count(F.lit(1)).over(season)}))
    replaced = outings.select(*MOTOR, "n", "last", F.explode("parts").alias("part"))
    again = F.lead("n").over(Window.partitionBy(*MOTOR, "part").orderBy("n"))
    spells = replaced.select("part", (F.coalesce(again, "last") - F.col("n")).cast("long").alias("outings"),
                             again.isNotNull().alias("ended"))
    lengths = spells.groupBy("part", "outings").agg(F.count(F.lit(1)).alias("spells"), F.count_if("ended").alias("replaced"))
    start = lengths.select("part", F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long")).distinct()
    lengths = lengths.union(start).groupBy("part", "outings").agg(
        F.sum("spells").alias("spells"), F.sum("replaced").alias("replaced"))
    longer = Window.partitionBy("part").orderBy(F.desc("outings"))
    up_to = Window.partitionBy("part").orderBy("outings").rowsBetween(Window.unboundedPreceding, 0)
    curve = lengths.withColumn("at_risk", F.sum("spells").over(longer)).filter("outings = 0 or replaced > 0")
    return curve.select("part", "outings", "at_risk", "replaced",
                        F.product(1 - F.col("replaced") / F.col("at_risk")).over(up_to).alias("survival"))


PART_SURVIVAL_CURVES_SQL = """
with card as (select * from card_entries
              qualify row_number() over (partition by race_date, venue_id, race_no, lane
                        order by fetched_at desc, racer_id desc, motor_no desc) = 1),
outing as (select e.race_date, e.venue_id, e.race_no, e.lane, c.motor_no, year(e.race_date) y,
                  row_number() over (partition by e.venue_id, y, c.motor_no order by e.race_date, e.race_no, e.lane) n,
                  count(*) over (partition by e.venue_id, y, c.motor_no) last
           from (select distinct race_date, venue_id, race_no, lane from exhibitions) e
                join card c using (race_date, venue_id, race_no, lane)),
ex as (select * from exhibitions
       qualify rank() over (partition by race_date, venue_id, race_no, lane order by published_at desc) = 1),
words as (select race_date, venue_id, race_no, lane,
                 unnest(regexp_split_to_array(replace(parts_replaced, chr(12288), ' '), '\\s+')) word from ex),
replaced as (select distinct o.venue_id, o.y, o.motor_no, o.n, o.last, regexp_replace(word, '×[0-9]+$', '') part
             from words join outing o using (race_date, venue_id, race_no, lane) where part <> ''),
spell as (select part, last, n, lead(n) over (partition by venue_id, y, motor_no, part order by n) again from replaced),
step as (select distinct part, 0 outings from spell union
         select distinct part, again - n from spell where again is not null),
counted as (select s.part, s.outings, count(*) filter (coalesce(again, last) - n >= outings) at_risk,
                   count(*) filter (again - n = outings) replaced
            from step s join spell using (part) group by all)
select *, product(1 - replaced / at_risk) over (partition by part order by outings) survival from counted
"""


def parts_replaced_together(spark: SparkSession, root: str, per_mille: int = 1) -> DataFrame:
    """Sets of engine parts that at least ``per_mille`` in 1,000 jobs replace together.

    A job is all that was replaced in one motor on one day.  Frequent sets
    are found by parallel FP-growth.
    """
    d = RaceData(spark, root)
    motors = programmed_boats(d).select(*RLK, "motor_no").filter("motor_no is not null")
    jobs = (replaced_parts(d.raw("exhibitions")).join(motors, RLK)
            .groupBy("venue_id", "motor_no", "race_date")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("parts")))).alias("items"))
            .filter(F.size("items") > 0).select("items").transform(materialize))
    n_jobs = jobs.count()
    # The threshold is compared in whole numbers; the search may return a little more.
    found = FPGrowth(itemsCol="items", minSupport=0.999 * per_mille / 1000).fit(jobs).freqItemsets if n_jobs else (
        jobs.withColumn("freq", F.lit(0).cast("long")))
    sets = (found.filter(F.col("freq") * 1000 >= per_mille * n_jobs)
            .select(F.array_sort("items").alias("parts"), F.col("freq").alias("jobs")).transform(materialize))
    single = sets.filter(F.size("parts") == 1).select(F.col("parts")[0].alias("part"), (F.col("jobs") / n_jobs).alias("alone"))
    members = sets.filter(F.size("parts") > 1).select("parts", "jobs", F.explode("parts").alias("part"))
    together = members.join(single, "part").groupBy("parts", "jobs").agg(F.product("alone").alias("expected"))
    share = F.col("jobs") / n_jobs
    return together.select("parts", "jobs", share.alias("share"), (share / F.col("expected")).alias("lift"))
