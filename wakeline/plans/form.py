"""Form before a race: what racers and motors had done by then, and whether new parts helped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..functions.text import nfkc
from ..operators.core import latest_by, share
from .base import RK, RLK, RaceData

MOTOR = ["venue_id", "year", "motor_no"]


def programmed_boats(d: RaceData) -> DataFrame:
    """Racer and motor of each race and lane, from the latest card line."""
    return latest_by(d.raw("card_entries"), RLK, ["fetched_at", "racer_id", "motor_no"], ["racer_id", "motor_no"])


def _motor_starts(d: RaceData, cards: DataFrame) -> DataFrame:
    """Boats that started, with the motor that their own card names."""
    starts = d.results().filter(R.is_start()).select(
        *RLK, "racer_id", R.is_win().cast("int").alias("won"), R.is_top_two().cast("int").alias("top_two"))
    return starts.join(cards.select(*RLK, "motor_no"), RLK, "left")


def race_form_guide(spark: SparkSession, root: str) -> DataFrame:
    """Each programmed boat's racer and motor record on the morning of the race.

    Starts and cards go through the same windows, ordered by day and ending
    the day before; a card adds nothing to the counts.  The three racer windows
    share one shuffle.
    """
    d = RaceData(spark, root)
    cards = programmed_boats(d)
    starts = _motor_starts(d, cards).withColumn("start", F.lit(1))
    rows = (starts.unionByName(cards, allowMissingColumns=True)
                  .withColumn("day", F.unix_date("race_date")).withColumn("year", F.year("race_date")))

    def before(*keys: str):
        return Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)

    figures = {
        "racer_starts": ("start", ["racer_id"]), "racer_wins": ("won", ["racer_id"]),
        "venue_starts": ("start", ["racer_id", "venue_id"]), "venue_wins": ("won", ["racer_id", "venue_id"]),
        "lane_starts": ("start", ["racer_id", "lane"]), "lane_wins": ("won", ["racer_id", "lane"]),
        "motor_starts": ("start", MOTOR), "motor_top_two": ("top_two", MOTOR),
    }
    last = F.max(F.when(F.col("start") == 1, F.col("race_date"))).over(before("racer_id"))
    counts = {name: F.coalesce(F.sum(value).over(before(*keys)), F.lit(0)).cast("long")
              for name, (value, keys) in figures.items()}
    return (rows.withColumns({"last_race_date": last} | counts).filter("start is null")
                .select(*RLK, "racer_id", "motor_no", *list(figures)[:6], "last_race_date", *list(figures)[6:]))


RACE_FORM_GUIDE_SQL = """
with card as (select * from card_entries
              qualify row_number() over (partition by race_date, venue_id, race_no, lane
                        order by fetched_at desc, racer_id desc, motor_no desc) = 1),
s as (select r.race_date, r.venue_id, r.race_no, r.lane, r.racer_id, trim(r.finish) f, c.motor_no
      from (select distinct * from race_results) r left join card c using (race_date, venue_id, race_no, lane)
      where trim(r.finish) not in ('K0', 'K1')),
racer as (select c.race_date, c.venue_id, c.race_no, c.lane,
                 count(*) racer_starts, count(*) filter (f = '01') racer_wins,
                 count(*) filter (s.venue_id = c.venue_id) venue_starts,
                 count(*) filter (s.venue_id = c.venue_id and f = '01') venue_wins,
                 count(*) filter (s.lane = c.lane) lane_starts,
                 count(*) filter (s.lane = c.lane and f = '01') lane_wins, max(s.race_date) last_race_date
          from card c join s on s.racer_id = c.racer_id and s.race_date < c.race_date group by all),
motor as (select c.race_date, c.venue_id, c.race_no, c.lane,
                 count(*) motor_starts, count(*) filter (f in ('01', '02')) motor_top_two
          from card c join s on s.venue_id = c.venue_id and s.motor_no = c.motor_no
               and year(s.race_date) = year(c.race_date) and s.race_date < c.race_date group by all)
select race_date, venue_id, race_no, lane, racer_id, motor_no,
       coalesce(racer_starts, 0) racer_starts, coalesce(racer_wins, 0) racer_wins,
       coalesce(venue_starts, 0) venue_starts, coalesce(venue_wins, 0) venue_wins,
       coalesce(lane_starts, 0) lane_starts, coalesce(lane_wins, 0) lane_wins, last_race_date,
       coalesce(motor_starts, 0) motor_starts, coalesce(motor_top_two, 0) motor_top_two
from card left join racer using (race_date, venue_id, race_no, lane)
     left join motor using (race_date, venue_id, race_no, lane)
"""


def replaced_parts(exhibitions: DataFrame) -> DataFrame:
    """The parts named by each race and lane's latest exhibition rows, counts such as ×2 cut off."""
    noted = exhibitions.groupBy(*RLK, "published_at").agg(F.collect_set("parts_replaced").alias("notes"))
    latest = latest_by(noted, RLK, ["published_at"], ["notes"]).filter(F.size("notes") > 0)
    words = F.split(nfkc(F.array_join("notes", " ")), r"\s+")
    names = F.transform(words, lambda w: F.regexp_replace(w, "×[0-9]+$", ""))
    return latest.select(*RLK, F.array_distinct(F.filter(names, lambda n: n != "")).alias("parts"))


def parts_replacement_effect(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per engine part, motors' top-two share in the days before and after it is replaced.

    Starts and replacements share windows over each motor's season, so no
    replacement is joined with its motor's starts.
    """
    d = RaceData(spark, root)
    cards = programmed_boats(d)
    replaced = (replaced_parts(d.raw("exhibitions")).join(cards.select(*RLK, "motor_no"), RLK)
                .filter("motor_no is not null"))
    starts = _motor_starts(d, cards).filter("motor_no is not null").withColumn("start", F.lit(1))
    rows = (starts.drop("racer_id", "won").unionByName(replaced, allowMissingColumns=True)
                  .withColumn("day", F.unix_date("race_date")).withColumn("year", F.year("race_date")))
    season = Window.partitionBy(*MOTOR).orderBy("day")
    same_day = Window.partitionBy(*MOTOR, "day").orderBy("race_no")
    spans = {"before": [season.rangeBetween(-days, -1), same_day.rangeBetween(Window.unboundedPreceding, -1)],
             "after": [season.rangeBetween(1, days), same_day.rangeBetween(0, Window.unboundedFollowing)]}
    counts = {f"{side}_{what}": sum(F.coalesce(F.sum(what).over(w), F.lit(0)) for w in windows)
              for side, windows in spans.items() for what in ("start", "top_two")}
    per_part = (rows.withColumns(counts).filter("start is null").withColumn("part", F.explode("parts"))
                    .groupBy("part").agg(F.count(F.lit(1)).alias("replacements"),
                                         *[F.sum(c).cast("long").alias(c) for c in counts]))
    return per_part.select(
        "part", "replacements",
        F.col("before_start").alias("before_starts"), share("before_top_two", "before_start").alias("before_share"),
        F.col("after_start").alias("after_starts"), share("after_top_two", "after_start").alias("after_share"))


PARTS_REPLACEMENT_EFFECT_SQL = """
with card as (select * from card_entries
              qualify row_number() over (partition by race_date, venue_id, race_no, lane
                        order by fetched_at desc, racer_id desc, motor_no desc) = 1),
s as (select r.race_date, r.venue_id, r.race_no, trim(r.finish) in ('01', '02') top_two, c.motor_no
      from (select distinct * from race_results) r join card c using (race_date, venue_id, race_no, lane)
      where trim(r.finish) not in ('K0', 'K1')),
ex as (select * from exhibitions
       qualify rank() over (partition by race_date, venue_id, race_no, lane order by published_at desc) = 1),
words as (select race_date, venue_id, race_no, lane,
                 unnest(regexp_split_to_array(replace(parts_replaced, chr(12288), ' '), '\\s+')) word from ex),
parts as (select distinct w.race_date, w.venue_id, w.race_no, w.lane, c.motor_no,
                 regexp_replace(word, '×[0-9]+$', '') part
          from words w join card c using (race_date, venue_id, race_no, lane)),
j as (select p.part, s.top_two, (s.race_date, s.race_no) < (p.race_date, p.race_no) before
      from parts p join s on s.venue_id = p.venue_id and s.motor_no = p.motor_no
           and year(s.race_date) = year(p.race_date) and abs(s.race_date - p.race_date) <= 30),
n as (select part, count(*) replacements from parts where part <> '' group by part)
select part, replacements, count(*) filter (before) before_starts,
       avg(top_two::int) filter (before) before_share, count(*) filter (not before) after_starts,
       avg(top_two::int) filter (not before) after_share
from n left join j using (part) group by part, replacements
"""
