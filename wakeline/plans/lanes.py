"""Lane, course and race-result statistics per venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import competition_rank, share
from .base import RK, RLK, RaceData
from .loading import exhibition_rank


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    """starts (not K0/K1), wins (01), top-two (01/02) and their shares per keys."""
    st = R.is_start()
    return (df.groupBy(*keys)
              .agg(F.sum(F.when(st, 1).otherwise(0)).cast("long").alias("starts"),
                   F.sum(F.when(R.is_win(), 1).otherwise(0)).cast("long").alias("wins"),
                   F.sum(F.when(R.is_top_two(), 1).otherwise(0)).cast("long").alias("top_two"))
              .withColumn("win_share", share("wins", "starts"))
              .withColumn("top_two_share", share("top_two", "starts")))


def lane_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and starting lane: starts, wins, top-two finishes and shares."""
    r = RaceData(spark, root).results()
    return _rates(r, ["venue_id", "lane"]).filter(F.col("starts") > 0)


LANE_WIN_RATES_SQL = """
with r as (select distinct * from race_results),
g as (select venue_id, lane,
        sum(case when trim(finish) not in ('K0','K1') then 1 else 0 end)::bigint starts,
        sum(case when trim(finish) = '01' then 1 else 0 end)::bigint wins,
        sum(case when trim(finish) in ('01','02') then 1 else 0 end)::bigint top_two
      from r group by all)
select *, wins / starts as win_share, top_two / starts as top_two_share from g where starts > 0
"""


def course_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and course taken at the start: starts, wins, top-two and shares."""
    r = RaceData(spark, root).results().filter(F.col("course").isNotNull())
    return _rates(r, ["venue_id", "course"]).filter(F.col("starts") > 0)


COURSE_WIN_RATES_SQL = """
with r as (select distinct * from race_results where course is not null),
g as (select venue_id, course,
        sum(case when trim(finish) not in ('K0','K1') then 1 else 0 end)::bigint starts,
        sum(case when trim(finish) = '01' then 1 else 0 end)::bigint wins,
        sum(case when trim(finish) in ('01','02') then 1 else 0 end)::bigint top_two
      from r group by all)
select *, wins / starts as win_share, top_two / starts as top_two_share from g where starts > 0
"""


def lane_win_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per venue with the win shares of lanes 1 to 6 side by side.

    The pivot values are listed, so Spark does not run a separate job to
    discover them.
    """
    rates = _rates(RaceData(spark, root).results(), ["venue_id", "lane"])
    rates = rates.filter(F.col("starts") > 0)
    wide = rates.groupBy("venue_id").pivot("lane", [1, 2, 3, 4, 5, 6]).agg(F.first("win_share"))
    return wide.select("venue_id", *[F.col(str(i)).alias(f"lane_{i}") for i in range(1, 7)])


LANE_WIN_PIVOT_SQL = """
with r as (select distinct * from race_results),
g as (select venue_id, lane,
        sum(case when trim(finish) = '01' then 1 else 0 end)
          / sum(case when trim(finish) not in ('K0','K1') then 1 else 0 end) s,
        sum(case when trim(finish) not in ('K0','K1') then 1 else 0 end) starts
      from r group by all)
select venue_id,
  max(case when lane = 1 then s end) lane_1, max(case when lane = 2 then s end) lane_2,
  max(case when lane = 3 then s end) lane_3, max(case when lane = 4 then s end) lane_4,
  max(case when lane = 5 then s end) lane_5, max(case when lane = 6 then s end) lane_6
from g where starts > 0 group by venue_id
"""


def lane1_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Lane 1 win share per venue and month with a three-calendar-month moving mean.

    The moving window runs over the monthly aggregates (at most twelve rows
    per venue and year), never over raw results.
    """
    wins = RaceData(spark, root).results().filter(R.is_win())
    races = wins.groupBy(*RK).agg(F.max(F.when(F.col("lane") == 1, 1).otherwise(0)).alias("l1"))
    monthly = (races.withColumn("month", R.month_start())
                    .groupBy("venue_id", "month")
                    .agg(F.count(F.lit(1)).alias("races"),
                         F.sum("l1").cast("long").alias("lane1_wins"))
                    .withColumn("win_share", share("lane1_wins", "races"))
                    .withColumn("__m", F.year("month") * 12 + F.month("month")))
    w = Window.partitionBy("venue_id").orderBy("__m").rangeBetween(-2, 0)
    return monthly.withColumn("moving_avg_3", F.avg("win_share").over(w)).drop("__m")


LANE1_MONTHLY_TREND_SQL = """
with r as (select distinct * from race_results),
w as (select race_date, venue_id, race_no, max(case when lane = 1 then 1 else 0 end) l1
      from r where trim(finish) = '01' group by all),
m as (select venue_id, date_trunc('month', race_date)::date mon, count(*) races,
             sum(l1)::bigint lane1_wins, sum(l1) / count(*) win_share
      from w group by 1, 2)
select venue_id, mon as "month", races, lane1_wins, win_share,
       avg(win_share) over (partition by venue_id order by year(mon) * 12 + month(mon)
                            range between 2 preceding and current row) moving_avg_3
from m
"""


def exhibition_rank_vs_finish(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tabulation of exhibition-time rank within the race against finishing place."""
    d = RaceData(spark, root)
    ex = latest_exhibitions_ranked(d)
    res = d.results().withColumn("place", R.place()).filter(F.col("place").isNotNull())
    joined = ex.filter(F.col("exhibition_rank").isNotNull()).join(res.select(*RLK, "place"), RLK)
    counts = joined.groupBy("exhibition_rank", "place").agg(F.count(F.lit(1)).alias("boats"))
    w = Window.partitionBy("exhibition_rank")
    return counts.withColumn("share", F.col("boats") / F.sum("boats").over(w))


def latest_exhibitions_ranked(d: RaceData) -> DataFrame:
    ex = d.exhibitions()
    return ex.withColumn("exhibition_rank", exhibition_rank(ex))


EXHIBITION_RANK_VS_FINISH_SQL = """
with e0 as (select distinct * from exhibitions),
e1 as (select *, row_number() over (partition by race_date, venue_id, race_no, lane
                                    order by published_at desc) rn from e0),
e as (select race_date, venue_id, race_no, lane,
             rank() over (partition by race_date, venue_id, race_no order by exhibition_time) rk
      from e1 where rn = 1 and exhibition_time is not null),
r as (select distinct * from race_results),
j as (select e.rk::int exhibition_rank, trim(r.finish)::int place
      from e join r using (race_date, venue_id, race_no, lane)
      where trim(r.finish) in ('01','02','03','04','05','06')),
g as (select exhibition_rank, place, count(*) boats from j group by all)
select *, boats / sum(boats) over (partition by exhibition_rank) share from g
"""


def exhibition_time_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Exhibition times standardised within each venue and day."""
    ex = RaceData(spark, root).exhibitions().filter(F.col("exhibition_time").isNotNull())
    # A venue-day has at most twelve races of six boats.
    w = Window.partitionBy("venue_id", "race_date")
    out = (ex.withColumn("day_mean", F.avg("exhibition_time").over(w))
             .withColumn("day_std", F.stddev_pop("exhibition_time").over(w)))
    z = F.when(F.col("day_std") != 0,
               (F.col("exhibition_time") - F.col("day_mean")) / F.col("day_std"))
    return out.select(*RLK, "exhibition_time", "day_mean", "day_std", z.alias("z"))


EXHIBITION_TIME_ZSCORES_SQL = """
with e0 as (select distinct * from exhibitions),
e1 as (select *, row_number() over (partition by race_date, venue_id, race_no, lane
                                    order by published_at desc) rn from e0),
e as (select * from e1 where rn = 1 and exhibition_time is not null),
s as (select *, avg(exhibition_time) over (partition by venue_id, race_date) day_mean,
             stddev_pop(exhibition_time) over (partition by venue_id, race_date) day_std from e)
select race_date, venue_id, race_no, lane, exhibition_time, day_mean, day_std,
       case when day_std <> 0 then (exhibition_time - day_mean) / day_std end z from s
"""


def lane1_fastest_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Back-test: 100 yen to win on lane 1 whenever it ran the fastest exhibition."""
    d = RaceData(spark, root)
    ex = d.exhibitions()
    per_race = ex.groupBy(*RK).agg(
        F.max(F.when(F.col("lane") == 1, F.col("exhibition_time"))).alias("t1"),
        F.min(F.when(F.col("lane") != 1, F.col("exhibition_time"))).alias("tmin_other"))
    bets = per_race.filter(F.col("t1").isNotNull()
                           & (F.col("tmin_other").isNull() | (F.col("tmin_other") >= F.col("t1"))))
    res = d.results()
    race_state = res.groupBy(*RK).agg(
        F.max(F.when((F.col("lane") == 1) & R.finish_code().isin("K0", "K1", "F", "L"), 1)
               .otherwise(0)).alias("refund"))
    counted = bets.join(race_state, RK).filter(F.col("refund") == 0)
    win1 = (d.payouts().filter((F.col("bet_type") == "win") & (F.col("combination") == "1"))
              .groupBy(*RK).agg(F.max("payout_yen").alias("ret")))
    scored = counted.join(win1, RK, "left").withColumn("ret", F.coalesce("ret", F.lit(0)))
    return (scored.groupBy("venue_id", F.year("race_date").alias("year"))
                  .agg(F.count(F.lit(1)).alias("bets"),
                       F.sum(F.when(F.col("ret") > 0, 1).otherwise(0)).cast("long").alias("hits"),
                       F.sum("ret").cast("long").alias("total_return"))
                  .withColumn("stake", F.col("bets") * 100)
                  .withColumn("roi", F.col("total_return") / F.col("stake") - 1)
                  .select("venue_id", "year", "bets", "hits", "stake", "total_return", "roi"))


LANE1_FASTEST_BACKTEST_SQL = """
with e1 as (select *, row_number() over (partition by race_date, venue_id, race_no, lane
                                         order by published_at desc) rn from exhibitions),
e as (select * from e1 where rn = 1),
pr as (select race_date, venue_id, race_no,
              max(case when lane = 1 then exhibition_time end) t1,
              min(case when lane <> 1 then exhibition_time end) tmin
       from e group by all),
b as (select * from pr where t1 is not null and (tmin is null or tmin >= t1)),
r as (select distinct * from race_results),
rs as (select race_date, venue_id, race_no,
              max(case when lane = 1 and trim(finish) in ('K0','K1','F','L') then 1 else 0 end) refund
       from r group by all),
p as (select distinct * from payouts),
w as (select race_date, venue_id, race_no, max(payout_yen) ret from p
      where lower(trim(bet_type)) = 'win' and trim(combination) = '1' group by all),
c as (select b.venue_id, year(b.race_date)::int as year, coalesce(w.ret, 0) ret
      from b join rs using (race_date, venue_id, race_no)
      left join w using (race_date, venue_id, race_no) where rs.refund = 0)
select venue_id, year, count(*) bets, sum(case when ret > 0 then 1 else 0 end)::bigint hits,
       100 * count(*) stake, sum(ret)::bigint total_return, sum(ret) / (100 * count(*)) - 1 roi
from c group by 1, 2
"""


def inside_move_racers(spark: SparkSession, root: str) -> DataFrame:
    """Racers who take a course inside their starting lane, and how often."""
    r = RaceData(spark, root).results().filter(F.col("course").isNotNull())
    inside = F.col("course") < F.col("lane")
    return (r.groupBy("racer_id")
             .agg(F.count(F.lit(1)).alias("starts"),
                  F.sum(F.when(inside, 1).otherwise(0)).cast("long").alias("inside_moves"),
                  F.avg(F.when(inside, F.col("lane") - F.col("course"))).alias("avg_gain"))
             .filter(F.col("inside_moves") > 0)
             .withColumn("inside_share", share("inside_moves", "starts"))
             .select("racer_id", "starts", "inside_moves", "inside_share", "avg_gain"))


INSIDE_MOVE_RACERS_SQL = """
with r as (select distinct * from race_results where course is not null),
g as (select racer_id, count(*) starts,
             sum(case when course < lane then 1 else 0 end)::bigint inside_moves,
             avg(case when course < lane then lane - course end) avg_gain
      from r group by 1)
select racer_id, starts, inside_moves, inside_moves / starts inside_share, avg_gain
from g where inside_moves > 0
"""


def motor_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Motors ranked within venue and year by the top-two share of their boats."""
    d = RaceData(spark, root)
    motors = d.entries().select(*RLK, "motor_no")
    starts = d.results().filter(R.is_start()).join(motors, RLK)
    agg = (starts.groupBy("venue_id", F.year("race_date").alias("year"), "motor_no")
                 .agg(F.count(F.lit(1)).alias("starts"),
                      F.sum(F.when(R.is_top_two(), 1).otherwise(0)).cast("long").alias("top_two"))
                 .withColumn("top_two_share", share("top_two", "starts")))
    return agg.withColumn("motor_rank", competition_rank(
        ["venue_id", "year"], [F.col("top_two_share").desc()]).cast("int"))


MOTOR_RANKINGS_SQL = """
with c1 as (select *, row_number() over (partition by race_date, venue_id, race_no, lane
                                         order by fetched_at desc, racer_id desc) rn
            from card_entries),
c as (select race_date, venue_id, race_no, lane, motor_no from c1 where rn = 1),
r as (select distinct * from race_results),
s as (select r.venue_id, year(r.race_date)::int as year, c.motor_no, trim(r.finish) f
      from r join c using (race_date, venue_id, race_no, lane) where trim(r.finish) not in ('K0','K1')),
g as (select venue_id, year, motor_no, count(*) starts,
             sum(case when f in ('01','02') then 1 else 0 end)::bigint top_two from s group by all)
select *, top_two / starts top_two_share,
       rank() over (partition by venue_id, year order by top_two / starts desc)::int motor_rank
from g
"""


def _winning_times(d: RaceData) -> DataFrame:
    r = d.results().filter(R.is_win())
    return (r.withColumn("secs", R.race_seconds("race_time"))
             .filter(F.col("secs").isNotNull()))


def race_time_records(spark: SparkSession, root: str) -> DataFrame:
    """Fastest winning time per venue and distance, with every race equalling it."""
    d = RaceData(spark, root)
    times = _winning_times(d).join(d.cards().select(*RK, "distance_m"), RK)
    record = times.groupBy("venue_id", "distance_m").agg(F.min("secs").alias("record_seconds"))
    return (times.join(record, ["venue_id", "distance_m"])
                 .filter(F.col("secs") == F.col("record_seconds"))
                 .select("venue_id", "distance_m", "record_seconds", "race_date", "race_no",
                         "lane", "racer_id"))


def race_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of winning times per venue and year.

    Spark's ``percentile`` interpolates linearly at position (n-1)p over the
    sorted values, and pre-aggregates distinct times per task.
    """
    t = _winning_times(RaceData(spark, root))
    return (t.groupBy("venue_id", F.year("race_date").alias("year"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile("secs", 0.5).alias("p50_seconds"),
                  F.percentile("secs", 0.9).alias("p90_seconds")))


RACE_TIME_PERCENTILES_SQL = """
with r as (select distinct * from race_results),
t as (select venue_id, year(race_date)::int as year,
             regexp_extract(trim(race_time), '^([0-9]+)''([0-9]{2})"([0-9])$', 1)::double * 60
           + regexp_extract(trim(race_time), '^([0-9]+)''([0-9]{2})"([0-9])$', 2)::double
           + regexp_extract(trim(race_time), '^([0-9]+)''([0-9]{2})"([0-9])$', 3)::double / 10 s
      from r where trim(finish) = '01'
        and regexp_matches(trim(race_time), '^([0-9]+)''([0-9]{2})"([0-9])$'))
select venue_id, year, count(*) n, quantile_cont(s, 0.5) p50_seconds, quantile_cont(s, 0.9) p90_seconds
from t group by 1, 2
"""


def results_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Races, lane-1 wins and trifecta upsets with subtotals over year, grade and venue.

    ``rollup`` computes all four levels from one partial aggregation;
    ``grouping_id`` tells a subtotal's null apart from a null grade.
    """
    d = RaceData(spark, root)
    wins = d.results().filter(R.is_win())
    races = wins.groupBy(*RK).agg(F.max(F.when(F.col("lane") == 1, 1).otherwise(0)).alias("l1"))
    grades = d.cards().select(*RK, R.grade_code().alias("grade_code"))
    tri = (d.payouts().filter(F.col("bet_type") == "trifecta")
             .groupBy(*RK).agg(F.max("payout_yen").alias("tri_max")))
    facts = (races.join(grades, RK, "left").join(tri, RK, "left")
                  .withColumn("year", F.year("race_date"))
                  .withColumn("upset", F.when(F.col("tri_max") >= 10_000, 1).otherwise(0)))
    rolled = (facts.rollup("year", "grade_code", "venue_id")
                   .agg(F.count(F.lit(1)).alias("races"),
                        F.sum("l1").cast("long").alias("lane1_wins"),
                        F.sum("upset").cast("long").alias("upsets"),
                        F.grouping_id().alias("__g")))
    level = (F.when(F.col("__g") == 0, 0).when(F.col("__g") == 1, 1)
              .when(F.col("__g") == 3, 2).otherwise(3))
    return rolled.select(level.alias("level"), "year", "grade_code", "venue_id",
                         "races", "lane1_wins", "upsets")


RACE_TIME_RECORDS_SQL = """
with r as (select distinct * from race_results),
c0 as (select *, row_number() over (partition by race_date, venue_id, race_no
          order by fetched_at desc, series_title desc, race_name desc) rn from race_cards),
t as (select r.venue_id, c0.distance_m, r.race_date, r.race_no, r.lane, r.racer_id,
             regexp_extract(trim(race_time), '^([0-9]+)''([0-9]{2})"([0-9])$', 1)::double * 60
           + regexp_extract(trim(race_time), '^([0-9]+)''([0-9]{2})"([0-9])$', 2)::double
           + regexp_extract(trim(race_time), '^([0-9]+)''([0-9]{2})"([0-9])$', 3)::double / 10 s
      from r join c0 on c0.rn = 1 and c0.race_date = r.race_date and c0.venue_id = r.venue_id
                    and c0.race_no = r.race_no
      where trim(finish) = '01' and regexp_matches(trim(race_time), '^([0-9]+)''([0-9]{2})"([0-9])$')),
m as (select *, min(s) over (partition by venue_id, distance_m) record_seconds from t)
select venue_id, distance_m, record_seconds, race_date, race_no, lane, racer_id from m
where s = record_seconds
"""

RESULTS_ROLLUP_SQL = """
with r as (select distinct * from race_results),
w as (select race_date, venue_id, race_no, max(case when lane = 1 then 1 else 0 end) l1
      from r where trim(finish) = '01' group by all),
c0 as (select *, row_number() over (partition by race_date, venue_id, race_no
          order by fetched_at desc, series_title desc, race_name desc) rn from race_cards),
g as (select race_date, venue_id, race_no,
             case trim(grade) when 'SG' then 'SG' when 'GⅠ' then 'G1' when 'G1' then 'G1'
                  when 'GⅡ' then 'G2' when 'G2' then 'G2' when 'GⅢ' then 'G3' when 'G3' then 'G3'
                  when '一般' then 'IP' end grade_code from c0 where rn = 1),
t as (select race_date, venue_id, race_no, max(payout_yen) m from (select distinct * from payouts)
      where lower(trim(bet_type)) = 'trifecta' group by all),
f as (select year(w.race_date)::int as year, g.grade_code, w.venue_id, w.l1,
             case when t.m >= 10000 then 1 else 0 end up
      from w left join g using (race_date, venue_id, race_no) left join t using (race_date, venue_id, race_no))
select case grouping(year, grade_code, venue_id) when 0 then 0 when 1 then 1 when 3 then 2 else 3 end::int level,
       year, grade_code, venue_id, count(*) races, sum(l1)::bigint lane1_wins, sum(up)::bigint upsets
from f group by rollup (year, grade_code, venue_id)
"""


def exhibition_predictiveness(spark: SparkSession, root: str) -> DataFrame:
    """How often the fastest exhibition boat wins, against how often lane 1 wins.

    Per venue and year, over races with at least one timed exhibition and a
    winner: races, fastest_wins (a winner had exhibition rank 1, ties
    included), lane1_wins, and both as shares of the races.
    """
    d = RaceData(spark, root)
    ranked = latest_exhibitions_ranked(d).filter(F.col("exhibition_rank").isNotNull())
    fastest = (ranked.groupBy(*RK)
                     .agg(F.collect_set(F.when(F.col("exhibition_rank") == 1, F.col("lane")))
                          .alias("__fast")))
    winners = (d.results().filter(R.is_win())
                .groupBy(*RK).agg(F.collect_set("lane").alias("__won")))
    j = fastest.join(winners, RK)
    fast_won = F.size(F.array_intersect("__fast", "__won")) > 0
    lane1 = F.array_contains("__won", 1)
    return (j.groupBy("venue_id", F.year("race_date").alias("year"))
             .agg(F.count(F.lit(1)).alias("races"),
                  F.sum(fast_won.cast("int")).cast("long").alias("fastest_wins"),
                  F.sum(lane1.cast("int")).cast("long").alias("lane1_wins"))
             .withColumn("fastest_win_share", share("fastest_wins", "races"))
             .withColumn("lane1_win_share", share("lane1_wins", "races")))


EXHIBITION_PREDICTIVENESS_SQL = """
with e0 as (select distinct * from exhibitions),
e1 as (select *, row_number() over (partition by race_date, venue_id, race_no, lane
                                    order by published_at desc) rn from e0),
e as (select race_date, venue_id, race_no, lane,
             rank() over (partition by race_date, venue_id, race_no order by exhibition_time) rk
      from e1 where rn = 1 and exhibition_time is not null),
r as (select distinct * from race_results),
w as (select race_date, venue_id, race_no, lane from r where trim(finish) = '01'),
races as (select distinct race_date, venue_id, race_no from e semi join w using (race_date, venue_id, race_no)),
f as (select races.*,
        exists (select 1 from e join w using (race_date, venue_id, race_no, lane)
                where e.rk = 1 and e.race_date = races.race_date and e.venue_id = races.venue_id
                  and e.race_no = races.race_no) fw,
        exists (select 1 from w where w.lane = 1 and w.race_date = races.race_date
                  and w.venue_id = races.venue_id and w.race_no = races.race_no) l1
      from races)
select venue_id, year(race_date)::int as year, count(*) races,
       sum(case when fw then 1 else 0 end)::bigint fastest_wins,
       sum(case when l1 then 1 else 0 end)::bigint lane1_wins,
       sum(case when fw then 1 else 0 end) / count(*) fastest_win_share,
       sum(case when l1 then 1 else 0 end) / count(*) lane1_win_share
from f group by 1, 2
"""
