"""The race-entry fact table and its daily incremental refresh.

One wide row per boat start joins the valid card line, the exhibition, the
parsed result, the race card and the newest race report.  All joins are on
the race key (plus lane), so Spark co-partitions them by race; missing
sources become nulls through left joins and never drop a start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import latest_by
from ..session import work_dir
from ..sources import write_partitioned
from .base import RK, RLK, RaceData

FACT_COLUMNS = ["race_date", "venue_id", "race_no", "lane", "racer_id", "finish", "place",
                "course", "racer_class", "national_win_rate", "motor_no", "motor_top_two_pct",
                "exhibition_time", "tilt", "grade", "race_name", "technique", "wind_mps",
                "wave_cm", "card_racer_matches"]


def build_facts(results: DataFrame, entries: DataFrame, exhibitions: DataFrame,
                cards: DataFrame, reports: DataFrame) -> DataFrame:
    """Fact rows from raw feeds (already filtered to the dates wanted)."""
    res = results.distinct()
    w = Window.partitionBy(*RLK)
    res = (res.withColumn("__n", F.count(F.lit(1)).over(w))
              .filter(F.col("__n") == 1).drop("__n"))
    card = latest_by(entries, RLK, ["fetched_at", "racer_id"],
                     ["racer_id", "racer_class", "national_win_rate", "motor_no",
                      "motor_top_two_pct"]).withColumnRenamed("racer_id", "card_racer_id")
    ex = latest_by(exhibitions, RLK, ["published_at"], ["exhibition_time", "tilt"])
    rc = latest_by(cards, RK, ["fetched_at", "series_title", "race_name"], ["grade", "race_name"])
    rep = latest_by(reports, RK, ["revision", "published_at"], ["technique", "wind_mps", "wave_cm"])
    j = (res.join(card, RLK, "left").join(ex, RLK, "left")
            .join(rc, RK, "left").join(rep, RK, "left"))
    return j.select(
        *RLK, "racer_id", "finish", R.place().alias("place"), "course", "racer_class",
        "national_win_rate", "motor_no", "motor_top_two_pct", "exhibition_time", "tilt",
        F.trim("grade").alias("grade"), "race_name", "technique", "wind_mps", "wave_cm",
        F.when(F.col("card_racer_id").isNotNull(),
               F.col("card_racer_id") == F.col("racer_id")).alias("card_racer_matches"))


def _facts_for(d: RaceData, date_filter=None) -> DataFrame:
    def src(name):
        df = d.raw(name)
        return df.filter(date_filter) if date_filter is not None else df

    return build_facts(src("race_results"), src("card_entries"), src("exhibitions"),
                       src("race_cards"), src("race_reports"))


def race_entry_facts(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Write one wide row per boat start across card, exhibition, result and report."""
    return write_partitioned(_facts_for(RaceData(spark, root)), table_path or work_dir(spark, "race_entry_facts"))


def latest_race_date(spark: SparkSession, root: str) -> dt.date | None:
    row = RaceData(spark, root).raw("race_results").agg(F.max("race_date")).first()
    return row[0] if row else None


def refresh_date(spark: SparkSession, root: str, run_date: dt.date | str,
                 table_path: str) -> DataFrame:
    """Rebuild the facts of ``run_date`` and replace only that date's partition.

    Every source is filtered to the run date before reading, so the filter
    reaches each Parquet scan.  The date's own partition folder is replaced,
    even by no rows: other dates keep what they held, a repeated run rewrites
    the same rows, and dates may be refreshed in any order.
    """
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    d = RaceData(spark, root)
    facts = _facts_for(d, F.col("race_date") == F.lit(run_date))
    facts.drop("race_date").write.mode("overwrite").parquet(f"{table_path}/race_date={run_date}")
    return (spark.read.schema(facts.schema).parquet(table_path)
                 .filter(F.col("race_date") == F.lit(run_date))
                 .select(*FACT_COLUMNS))


def daily_incremental_refresh(spark: SparkSession, root: str,
                              run_date: dt.date | str | None = None,
                              table_path: str | None = None) -> DataFrame:
    """Refresh one date of the fact table (default: the latest race date in the results)."""
    if run_date is None:
        run_date = latest_race_date(spark, root)
    if table_path is None:
        table_path = work_dir(spark, "race_entry_facts")
    if run_date is None:
        return _facts_for(RaceData(spark, root)).filter("false")
    return refresh_date(spark, root, run_date, table_path)


RACE_ENTRY_FACTS_SQL = """
with r0 as (select distinct * from race_results),
r as (select * from r0 qualify count(*) over (partition by race_date, venue_id, race_no, lane) = 1),
ce as (select *, row_number() over (partition by race_date, venue_id, race_no, lane
          order by fetched_at desc, racer_id desc, racer_class desc nulls last,
                   national_win_rate desc nulls last, motor_no desc nulls last,
                   motor_top_two_pct desc nulls last) rn from card_entries),
ex as (select *, row_number() over (partition by race_date, venue_id, race_no, lane
          order by published_at desc, exhibition_time desc nulls last, tilt desc nulls last) rn
       from exhibitions),
rc as (select *, row_number() over (partition by race_date, venue_id, race_no
          order by fetched_at desc, series_title desc, race_name desc, grade desc nulls last) rn
       from race_cards),
rp as (select *, row_number() over (partition by race_date, venue_id, race_no
          order by revision desc, published_at desc, technique desc nulls last,
                   wind_mps desc nulls last, wave_cm desc nulls last) rn from race_reports)
select r.race_date, r.venue_id, r.race_no, r.lane, r.racer_id, r.finish,
       case when trim(r.finish) in ('01','02','03','04','05','06') then trim(r.finish)::int end place,
       r.course, ce.racer_class, ce.national_win_rate, ce.motor_no, ce.motor_top_two_pct,
       ex.exhibition_time, ex.tilt, trim(rc.grade) grade, rc.race_name, rp.technique, rp.wind_mps,
       rp.wave_cm, case when ce.racer_id is not null then ce.racer_id = r.racer_id end card_racer_matches
from r
left join ce on ce.rn = 1 and ce.race_date = r.race_date and ce.venue_id = r.venue_id
            and ce.race_no = r.race_no and ce.lane = r.lane
left join ex on ex.rn = 1 and ex.race_date = r.race_date and ex.venue_id = r.venue_id
            and ex.race_no = r.race_no and ex.lane = r.lane
left join rc on rc.rn = 1 and rc.race_date = r.race_date and rc.venue_id = r.venue_id
            and rc.race_no = r.race_no
left join rp on rp.rn = 1 and rp.race_date = r.race_date and rp.venue_id = r.venue_id
            and rp.race_no = r.race_no
"""
