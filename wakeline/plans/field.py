"""The field of racers as a whole: who is active, who stands out, and what to expect of whom where."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.dominance import undominated
from ..operators.sketch_tables import add_days, distinct_by_month_range
from ..session import stored, work_dir
from .base import RaceData
from .models import test_cutoff


def active_racers_by_range(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Estimated number of different racers in every range of months.

    ``table`` (default: a scratch one) keeps one small summary per race date.
    Dates that it has are not read again, and every range is answered from it alone.
    """
    table = table or f"{work_dir(spark, 'active_racers')}/days"
    add_days(spark, table, RaceData(spark, root).raw("race_results").select("race_date", "racer_id"), "race_date", "racer_id")
    ranges = distinct_by_month_range(spark.read.parquet(table), "race_date")
    return ranges.withColumnRenamed("estimate", "racers_est")


def undominated_racers(spark: SparkSession, root: str) -> DataFrame:
    """Racers whom no other beats on starts, wins, top-three finishes and start timing together."""
    timing = F.trim("start_timing")
    # Timings are summed as decimals, so that equal means are equal numbers.
    seconds = F.when(timing.rlike(r"^[0-9]*\.[0-9]+$"), timing.cast("decimal(12,6)"))
    finish = R.finish_code()
    starts = RaceData(spark, root).results().filter(R.is_start())
    racers = starts.groupBy("racer_id").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(finish == "01").alias("wins"),
        F.count_if(finish.isin("01", "02", "03")).alias("top_three"),
        F.sum(seconds).alias("seconds"), F.count(seconds).alias("timed")).filter("timed > 0")
    measured = racers.select("racer_id", "starts", (F.col("wins") / F.col("starts")).alias("win_share"),
                             (F.col("top_three") / F.col("starts")).alias("top_three_share"),
                             (F.col("seconds").cast("double") / F.col("timed")).alias("avg_start"))
    return undominated(measured, ["starts", "win_share", "top_three_share"], ["avg_start"])


UNDOMINATED_RACERS_SQL = """
with s as (select *, trim(finish) f, trim(start_timing) t from (select distinct * from race_results)
           where trim(finish) not in ('K0', 'K1')),
m as (select racer_id, count(*) starts, count(*) filter (f = '01') / count(*) win_share,
             count(*) filter (f in ('01', '02', '03')) / count(*) top_three_share,
             sum(case when regexp_full_match(t, '[0-9]*\\.[0-9]+') then t::decimal(12,6) end)::double
               / count(*) filter (regexp_full_match(t, '[0-9]*\\.[0-9]+')) avg_start
      from s group by racer_id having count(*) filter (regexp_full_match(t, '[0-9]*\\.[0-9]+')) > 0)
select * from m b where not exists (
  select 1 from m a where a.starts >= b.starts and a.win_share >= b.win_share and a.top_three_share >= b.top_three_share
         and a.avg_start <= b.avg_start and (a.starts, a.win_share, a.top_three_share, a.avg_start)
                                            <> (b.starts, b.win_share, b.top_three_share, b.avg_start))
"""


# How many starts the next wider average counts for, when a racer's and a racer's venue average are estimated.
RACER_WEIGHT, VENUE_WEIGHT = 12, 40


def racer_venue_forecast(spark: SparkSession, root: str, test_share: float = 0.2) -> DataFrame:
    """Points that each racer should average at each venue, also where the racer has never raced.

    Averages over few starts say little, so each leans on a wider one: a racer's
    on that of all racers, and a racer's at one venue on what racer and venue suggest.
    Only starts before the last ``test_share`` of race dates count.  Points are
    whole numbers, so sums and reruns agree.
    """
    d = RaceData(spark, root)
    cutoff = test_cutoff(d, test_share)
    starts = d.starts().filter(F.col("race_date") < F.lit(cutoff)).select("racer_id", "venue_id", "points")
    pairs = starts.groupBy("racer_id", "venue_id").agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("n"))
    pairs = stored(pairs, "venue-points")
    mean = pairs.agg(F.sum("points") / F.sum("n")).first()[0] or 0.0

    def lean(points: Column, n: Column, wider: Column, weight: int) -> Column:
        return (points + weight * wider) / (n + weight)

    def averages(key: str, name: str) -> DataFrame:
        return pairs.groupBy(key).agg(lean(F.sum("points"), F.sum("n"), F.lit(mean), RACER_WEIGHT).alias(name))

    # There are two dozen venues.
    every = averages("racer_id", "racer").crossJoin(F.broadcast(averages("venue_id", "venue")))
    likely = F.col("racer") + F.col("venue") - mean
    expected = lean(F.coalesce("points", F.lit(0)), F.coalesce("n", F.lit(0)), likely, VENUE_WEIGHT)
    return every.join(pairs, ["racer_id", "venue_id"], "left").select(
        "racer_id", "venue_id", F.least(F.greatest(expected, F.lit(0.0)), F.lit(10.0)).alias("expected_points"))
