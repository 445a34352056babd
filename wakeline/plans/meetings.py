"""Meetings (series): reconstruction, standings, champions and title parsing.

A meeting is identified by its venue and first day; every race card says
which day of the meeting it belongs to, so the first day is
``race_date - (series_day - 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import racing as R
from ..functions.text import nfkc
from ..operators.core import competition_rank, mode_value
from .base import RK, RaceData

MEETING = ["venue_id", "start_date"]


def _cards_with_meeting(d: RaceData) -> DataFrame:
    return d.cards().withColumn("start_date", R.meeting_start())


def meeting_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """Meetings per venue with dates seen, race count, title, grade and final."""
    c = (_cards_with_meeting(RaceData(spark, root))
         .withColumn("series_title", F.trim("series_title"))
         .withColumn("grade_code", R.grade_code()))
    base = (c.groupBy(*MEETING)
             .agg(F.max("race_date").alias("last_date_seen"),
                  F.count_distinct("race_date").alias("days_seen"),
                  F.count(F.lit(1)).alias("races"),
                  F.max(F.when(R.is_final(), 1).otherwise(0)).alias("__f")))
    title = mode_value(c, MEETING, "series_title", "series_title")
    grade = mode_value(c, MEETING, "grade_code", "grade_code")
    return (base.join(title, MEETING, "left").join(grade, MEETING, "left")
                .select(*MEETING, "last_date_seen", "days_seen", "races", "series_title",
                        "grade_code", (F.col("__f") == 1).alias("has_final")))


def meeting_standings(spark: SparkSession, root: str, qualifiers: int = 18) -> DataFrame:
    """Qualifying standings: racers' average heat points per meeting, ranked."""
    d = RaceData(spark, root)
    heats = _cards_with_meeting(d).filter(R.is_heat()).select(*RK, "start_date")
    s = d.starts().join(heats, RK)
    g = (s.groupBy("venue_id", "start_date", "racer_id")
          .agg(F.count(F.lit(1)).alias("starts"), F.sum("points").cast("long").alias("points"))
          .withColumn("avg_points", F.col("points") / F.col("starts")))
    # A meeting has at most a few dozen racers, so the ranking window is small.
    ranked = g.withColumn("standing",
                          competition_rank(MEETING, [F.col("avg_points").desc()]).cast("int"))
    return ranked.withColumn("qualified", F.col("standing") <= qualifiers)


MEETING_STANDINGS_SQL = """
with c as (select *, row_number() over (partition by race_date, venue_id, race_no
                                        order by fetched_at desc, series_title desc) rn
           from race_cards),
h as (select race_date, venue_id, race_no, race_date - (series_day - 1)::int start_date
      from c where rn = 1 and starts_with(trim(race_name), '予選')),
r as (select distinct * from race_results),
s as (select h.venue_id, h.start_date, r.racer_id,
             case trim(r.finish) when '01' then 10 when '02' then 8 when '03' then 6 when '04' then 4
                  when '05' then 2 when '06' then 1 else 0 end p
      from r join h using (race_date, venue_id, race_no) where trim(r.finish) not in ('K0','K1')),
g as (select venue_id, start_date, racer_id, count(*) starts, sum(p)::bigint points,
             sum(p) / count(*) avg_points from s group by all)
select *, rank() over (partition by venue_id, start_date order by avg_points desc)::int standing,
       rank() over (partition by venue_id, start_date order by avg_points desc) <= 18 qualified
from g
"""


def meeting_champions(spark: SparkSession, root: str) -> DataFrame:
    """The winner of each meeting's final with lane, course, technique and trifecta payout."""
    d = RaceData(spark, root)
    finals = _cards_with_meeting(d).filter(R.is_final()).select(*RK, "start_date")
    winners = d.results().filter(R.is_win()).select(*RK, "racer_id", "lane", "course")
    tech = d.reports().select(*RK, F.trim("technique").alias("technique"))
    tri = (d.payouts().filter(F.col("bet_type") == "trifecta")
             .groupBy(*RK).agg(F.max("payout_yen").alias("trifecta_yen")))
    j = finals.join(winners, RK).join(tech, RK, "left").join(tri, RK, "left")
    return j.select("venue_id", "start_date", "race_date", "racer_id", "lane", "course",
                    "technique", "trifecta_yen")


EDITION_PATTERN = r"^第([0-9]+)回\s*(.*)$"


def meeting_title_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each meeting's title split into edition number and core title."""
    c = _cards_with_meeting(RaceData(spark, root))
    titled = c.withColumn("__t", F.trim(nfkc(F.col("series_title"))))
    title = mode_value(titled, MEETING, "__t", "title")
    ok = F.col("title").rlike(r"(?s)" + EDITION_PATTERN)
    edition = F.when(ok, F.regexp_extract("title", r"(?s)" + EDITION_PATTERN, 1).try_cast("int"))
    core = F.when(ok, F.regexp_extract("title", r"(?s)" + EDITION_PATTERN, 2)).otherwise(F.col("title"))
    return title.select(*MEETING, "title", edition.alias("edition"), core.alias("core_title"))


_CARDS_SQL = """
c0 as (select *, row_number() over (partition by race_date, venue_id, race_no
          order by fetched_at desc, series_title desc, race_name desc) rn from race_cards),
c as (select *, race_date - (series_day - 1)::int start_date from c0 where rn = 1)"""

MEETING_RECONSTRUCTION_SQL = "with" + _CARDS_SQL + """,
t as (select venue_id, start_date, trim(series_title) v, count(*) n from c group by all),
tm as (select venue_id, start_date, arg_min(v, (-n, v)) series_title from t group by all),
g as (select venue_id, start_date,
             case trim(grade) when 'SG' then 'SG' when 'GⅠ' then 'G1' when 'G1' then 'G1'
                  when 'GⅡ' then 'G2' when 'G2' then 'G2' when 'GⅢ' then 'G3' when 'G3' then 'G3'
                  when '一般' then 'IP' end v from c),
gc as (select venue_id, start_date, v, count(*) n from g where v is not null group by all),
gm as (select venue_id, start_date, arg_min(v, (-n, v)) grade_code from gc group by all),
m as (select venue_id, start_date, max(race_date) last_date_seen, count(distinct race_date) days_seen,
             count(*) races, bool_or(trim(race_name) = '優勝戦') has_final from c group by all)
select m.venue_id, m.start_date, m.last_date_seen, m.days_seen, m.races, tm.series_title, gm.grade_code,
       m.has_final
from m left join tm using (venue_id, start_date) left join gm using (venue_id, start_date)
"""

MEETING_CHAMPIONS_SQL = "with" + _CARDS_SQL + """,
r as (select distinct * from race_results),
rp as (select *, row_number() over (partition by race_date, venue_id, race_no
          order by revision desc, published_at desc, technique desc nulls last) rn from race_reports),
t as (select race_date, venue_id, race_no, max(payout_yen) trifecta_yen
      from (select distinct * from payouts) where lower(trim(bet_type)) = 'trifecta' group by all)
select c.venue_id, c.start_date, c.race_date, r.racer_id, r.lane, r.course, trim(rp.technique) technique,
       t.trifecta_yen
from c join r using (race_date, venue_id, race_no)
left join rp on rp.rn = 1 and rp.race_date = c.race_date and rp.venue_id = c.venue_id
            and rp.race_no = c.race_no
left join t on t.race_date = c.race_date and t.venue_id = c.venue_id and t.race_no = c.race_no
where trim(c.race_name) = '優勝戦' and trim(r.finish) = '01'
"""


def racer_meeting_history(spark: SparkSession, root: str) -> DataFrame:
    """Each racer's path through each meeting: heats, standing and the final.

    One row per meeting and racer with any result row in the meeting's
    races: races run (distinct result rows), heat starts and points with the
    qualifying standing, whether the racer was in the final, and the place
    taken in it (null when unplaced or not in the final).
    """
    d = RaceData(spark, root)
    cards = _cards_with_meeting(d).select(*RK, "start_date", "race_name")
    res = d.results().join(cards, RK)
    heat_start = R.is_heat() & R.is_start()
    per = (res.groupBy("venue_id", "start_date", "racer_id")
              .agg(F.count(F.lit(1)).alias("races"),
                   F.sum(F.when(heat_start, 1).otherwise(0)).cast("long").alias("heat_starts"),
                   F.sum(F.when(heat_start, R.points()).otherwise(0)).cast("long")
                    .alias("heat_points"),
                   F.max(R.is_final().cast("int")).alias("__f"),
                   F.min(F.when(R.is_final(), R.place())).alias("final_place")))
    standing = meeting_standings(spark, root).select(*MEETING, "racer_id", "standing", "qualified")
    out = per.join(standing, MEETING + ["racer_id"], "left")
    return out.select(*MEETING, "racer_id", "races", "heat_starts", "heat_points", "standing",
                      "qualified", (F.col("__f") == 1).alias("raced_final"),
                      F.col("final_place").cast("int").alias("final_place"))


RACER_MEETING_HISTORY_SQL = "with" + _CARDS_SQL + """,
r as (select distinct * from race_results),
j as (select c.venue_id, c.start_date, r.racer_id, trim(c.race_name) rn_, trim(r.finish) f
      from r join c using (race_date, venue_id, race_no)),
p as (select venue_id, start_date, racer_id, count(*) races,
        sum(case when starts_with(rn_, '予選') and f not in ('K0','K1') then 1 else 0 end)::bigint heat_starts,
        sum(case when starts_with(rn_, '予選') and f not in ('K0','K1') then
              case f when '01' then 10 when '02' then 8 when '03' then 6 when '04' then 4
                     when '05' then 2 when '06' then 1 else 0 end else 0 end)::bigint heat_points,
        bool_or(rn_ = '優勝戦') raced_final,
        min(case when rn_ = '優勝戦' and f in ('01','02','03','04','05','06') then f::int end) final_place
      from j group by all),
s as (select venue_id, start_date, racer_id,
             sum(case f when '01' then 10 when '02' then 8 when '03' then 6 when '04' then 4
                        when '05' then 2 when '06' then 1 else 0 end) / count(*) avg_points
      from j where starts_with(rn_, '予選') and f not in ('K0','K1') group by all),
st as (select *, rank() over (partition by venue_id, start_date order by avg_points desc)::int standing
       from s)
select p.venue_id, p.start_date, p.racer_id, p.races, p.heat_starts, p.heat_points, st.standing,
       st.standing <= 18 qualified, p.raced_final, p.final_place
from p left join st using (venue_id, start_date, racer_id)
"""
