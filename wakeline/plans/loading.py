"""Loading jobs: raw feeds into clean, typed tables partitioned by race date.

Each ``clean_*`` function takes the raw DataFrame and returns
``(clean, rejected)``; the ``load_*`` job writes both below ``folder`` (by
default a scratch folder that lasts as long as the session) and returns the clean
table as stored.  Re-running a load replaces exactly the dates it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..functions.text import canonical_name
from ..operators.core import latest_by
from ..session import work_dir
from ..sources import write_partitioned
from .base import RK, RLK, RaceData


def _null_key(cols: list[str]) -> F.Column:
    expr = F.lit(False)
    for c in cols:
        expr = expr | F.col(c).isNull()
    return expr


def store(spark: SparkSession, name: str, clean: DataFrame, rejected: DataFrame | None = None,
          folder: str | None = None, partition_col: str = "race_date") -> DataFrame:
    """Write a clean table, and beside it the rows it had to reject; return the table as stored."""
    folder = folder or work_dir(spark, name)
    if rejected is not None:
        rejected.write.mode("overwrite").parquet(f"{folder}/{name}_rejected")
    return write_partitioned(clean, f"{folder}/{name}", partition_col)


# -- race cards ------------------------------------------------------------

RACE_CARD_COLUMNS = ["race_date", "venue_id", "race_no", "series_title", "series_day",
                     "grade_code", "race_name", "is_final", "distance_m", "deadline_at",
                     "fetched_at"]


def clean_race_cards(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One card per race: latest fetch, ties to the greatest title then race name."""
    bad = _null_key(RK) | ~F.col("race_no").between(1, 12)
    flagged = raw.withColumn("__bad", F.coalesce(bad, F.lit(True)))
    rejected = flagged.filter("__bad").drop("__bad")
    good = flagged.filter(~F.col("__bad")).drop("__bad")
    best = latest_by(good, RK, ["fetched_at", "series_title", "race_name"])
    clean = (best.withColumn("grade_code", R.grade_code())
                 .withColumn("is_final", R.is_final())
                 .withColumn("series_title", F.trim("series_title"))
                 .withColumn("race_name", F.trim("race_name"))
                 .select(*RACE_CARD_COLUMNS))
    return clean, rejected


def load_race_cards(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Clean race table: one row per race with a normalised grade code."""
    return store(spark, "race_cards", *clean_race_cards(RaceData(spark, root).raw("race_cards")), folder)


# -- card entries ------------------------------------------------------------

CARD_ENTRY_COLUMNS = ["race_date", "venue_id", "race_no", "lane", "racer_id", "racer_name",
                      "racer_class", "branch", "age", "weight_kg", "f_count", "l_count",
                      "avg_st", "national_win_rate", "national_top_two_pct",
                      "local_win_rate", "motor_no", "motor_top_two_pct", "boat_no",
                      "boat_top_two_pct", "is_replacement", "fetched_at"]


def clean_card_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid programme line per race and lane.

    The latest fetch wins (ties: greatest racer_id).  ``is_replacement``
    marks lanes where an earlier fetch named a different racer.  Both are
    computed in one pass over a window per race and lane, a group of a
    handful of fetches.
    """
    bad = _null_key(RLK) | ~F.col("lane").between(1, 6)
    flagged = raw.withColumn("__bad", F.coalesce(bad, F.lit(True)))
    rejected = flagged.filter("__bad").drop("__bad")
    good = flagged.filter(~F.col("__bad")).drop("__bad")
    payload = [c for c in good.columns if c not in RLK]
    best = latest_by(good, RLK, ["fetched_at", "racer_id"], payload)
    # Earlier fetches naming another racer: aggregate per lane, then compare.
    chosen = best.select(*RLK, F.col("fetched_at").alias("__f"), F.col("racer_id").alias("__r"))
    prior = (good.select(*RLK, "fetched_at", "racer_id").join(chosen, RLK)
                 .groupBy(*RLK)
                 .agg(F.max(F.when((F.col("fetched_at") < F.col("__f"))
                                   & (F.col("racer_id") != F.col("__r")), 1)
                            .otherwise(0)).alias("__rep")))
    clean = (best.join(prior, RLK, "left")
                 .withColumn("is_replacement", F.coalesce(F.col("__rep") == 1, F.lit(False)))
                 .withColumn("racer_name", canonical_name("racer_name"))
                 .withColumn("racer_class", F.upper(F.trim("racer_class")))
                 .select(*CARD_ENTRY_COLUMNS))
    return clean, rejected


def load_card_entries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The programme: valid card line per race and lane, with canonical names."""
    return store(spark, "card_entries", *clean_card_entries(RaceData(spark, root).raw("card_entries")), folder)


# -- exhibitions -------------------------------------------------------------

EXHIBITION_COLUMNS = ["race_date", "venue_id", "race_no", "lane", "exhibition_time",
                      "exhibition_rank", "tilt", "st_course", "st_seconds", "st_flying",
                      "parts_replaced", "propeller", "weight_adjust_kg", "published_at"]


def exhibition_rank(df: DataFrame) -> F.Column:
    """Rank of exhibition_time within the race (1 = fastest); null time, null rank."""
    w = Window.partitionBy(*RK, F.col("exhibition_time").isNull()).orderBy("exhibition_time")
    return F.when(F.col("exhibition_time").isNotNull(), F.rank().over(w)).cast("int")


def clean_exhibitions(raw: DataFrame) -> DataFrame:
    """Latest exhibition per race and lane with parsed start timings and ranks."""
    best = latest_by(raw.distinct(), RLK, ["published_at"])
    t = F.trim("st_timing")
    return (best.withColumn("exhibition_rank", exhibition_rank(best))
                .withColumn("st_seconds", R.start_seconds("st_timing"))
                .withColumn("st_flying", F.when(F.col("st_timing").isNotNull(), t.startswith("F")))
                .select(*EXHIBITION_COLUMNS))


def load_exhibitions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Exhibition runs per race and lane with start timings and time ranks."""
    return store(spark, "exhibitions", clean_exhibitions(RaceData(spark, root).raw("exhibitions")), folder=folder)


# -- race results ------------------------------------------------------------

RESULT_COLUMNS = ["race_date", "venue_id", "race_no", "lane", "racer_id", "finish", "place",
                  "status", "course", "start_seconds", "race_seconds", "points",
                  "counts_as_start"]


def clean_race_results(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed result rows per start, and the rows that cannot be trusted.

    A race and lane with two differing rows, or a finish code outside the
    known set, is quarantined whole.
    """
    distinct = raw.distinct()
    w = Window.partitionBy(*RLK)
    flagged = (distinct.withColumn("__n", F.count(F.lit(1)).over(w))
                       .withColumn("__ok", (F.col("__n") == 1)
                                   & F.coalesce(R.finish_code().isin(R.FINISH_CODES), F.lit(False))))
    quarantine = flagged.filter(~F.col("__ok")).drop("__n", "__ok")
    good = flagged.filter("__ok").drop("__n", "__ok")
    clean = (good.withColumn("finish", R.finish_code())
                 .withColumn("place", R.place())
                 .withColumn("status", R.finish_status())
                 .withColumn("start_seconds", R.start_seconds("start_timing"))
                 .withColumn("race_seconds", R.race_seconds("race_time"))
                 .withColumn("points", R.points())
                 .withColumn("counts_as_start", R.is_start())
                 .select(*RESULT_COLUMNS))
    return clean, quarantine


def load_race_results(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Parsed race results: placing, status, timings and points per start."""
    return store(spark, "race_results", *clean_race_results(RaceData(spark, root).raw("race_results")), folder)


# -- racer handbook ------------------------------------------------------------

RACER_TERM_COLUMNS = ["racer_id", "term", "term_start", "term_end", "racer_name", "branch",
                      "racer_class", "sex", "birth_date", "weight_kg", "win_rate",
                      "top_two_pct", "starts", "published_on"]


def reduce_racer_terms(raw: DataFrame) -> DataFrame:
    """One handbook row per racer and (trimmed, well-formed) term.

    The latest publication wins, then the greatest win rate; names are made
    canonical.
    """
    rows = (raw.filter(R.is_valid_term()).distinct()
               .withColumn("term", R.clean_term()))
    best = latest_by(rows, ["racer_id", "term"], ["published_on", "win_rate"])
    return (best.withColumn("term_start", R.term_start())
                .withColumn("term_end", R.term_end())
                .withColumn("racer_name", canonical_name("racer_name"))
                .select(*RACER_TERM_COLUMNS))


def clean_racer_terms(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    rejected = raw.filter(~F.coalesce(R.is_valid_term(), F.lit(False)))
    return reduce_racer_terms(raw), rejected


def load_racer_terms(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The half-yearly racer handbook: one clean row per racer and term."""
    return store(spark, "racer_terms", *clean_racer_terms(RaceData(spark, root).raw("racer_terms")), folder, "term")


_GRADE_CODE_SQL = """case trim(grade) when 'SG' then 'SG' when 'GⅠ' then 'G1' when 'G1' then 'G1'
     when 'GⅡ' then 'G2' when 'G2' then 'G2' when 'GⅢ' then 'G3' when 'G3' then 'G3'
     when '一般' then 'IP' end"""

LOAD_RACE_CARDS_SQL = """
with g as (select * from race_cards
           where race_date is not null and venue_id is not null and race_no between 1 and 12),
b as (select *, row_number() over (partition by race_date, venue_id, race_no
         order by fetched_at desc, series_title desc, race_name desc, series_day desc nulls last,
                  grade desc nulls last, distance_m desc nulls last, deadline_at desc nulls last) rn
      from g)
select race_date, venue_id, race_no, trim(series_title) series_title, series_day,
       """ + _GRADE_CODE_SQL + """ grade_code, trim(race_name) race_name,
       trim(race_name) = '優勝戦' is_final, distance_m, deadline_at, fetched_at
from b where rn = 1
"""

LOAD_EXHIBITIONS_SQL = """
with d as (select distinct * from exhibitions),
b as (select *, row_number() over (partition by race_date, venue_id, race_no, lane
         order by published_at desc, exhibition_time desc nulls last, tilt desc nulls last,
                  st_course desc nulls last, st_timing desc nulls last, parts_replaced desc nulls last,
                  propeller desc nulls last, weight_adjust_kg desc nulls last) rn from d),
c as (select * from b where rn = 1)
select race_date, venue_id, race_no, lane, exhibition_time,
       case when exhibition_time is not null then
         (rank() over (partition by race_date, venue_id, race_no, exhibition_time is null
                       order by exhibition_time))::int end exhibition_rank,
       tilt, st_course,
       case when regexp_matches(trim(st_timing), '^[0-9]*\\.[0-9]+$') then trim(st_timing)::double
            when regexp_matches(trim(st_timing), '^F[0-9]*\\.[0-9]+$') then -(substr(trim(st_timing), 2)::double)
       end st_seconds,
       case when st_timing is not null then starts_with(trim(st_timing), 'F') end st_flying,
       parts_replaced, propeller, weight_adjust_kg, published_at
from c
"""

LOAD_RACE_RESULTS_SQL = """
with d as (select distinct * from race_results),
g as (select * from d
      qualify count(*) over (partition by race_date, venue_id, race_no, lane) = 1
          and trim(finish) in ('01','02','03','04','05','06','F','L','K0','K1','S0','S1','S2')),
x as (select *, trim(finish) f, trim(start_timing) st, trim(race_time) rt from g)
select race_date, venue_id, race_no, lane, racer_id, f finish,
       case when f in ('01','02','03','04','05','06') then f::int end place,
       case when f in ('01','02','03','04','05','06') then 'placed' when f = 'F' then 'flying'
            when f = 'L' then 'late' when f in ('K0','K1') then 'absent' else 'disqualified' end status,
       course,
       case when regexp_matches(st, '^[0-9]*\\.[0-9]+$') then st::double
            when regexp_matches(st, '^F[0-9]*\\.[0-9]+$') then -(substr(st, 2)::double) end start_seconds,
       case when regexp_matches(rt, '^([0-9]+)''([0-9]{2})"([0-9])$') then
         regexp_extract(rt, '^([0-9]+)''([0-9]{2})"([0-9])$', 1)::double * 60
         + regexp_extract(rt, '^([0-9]+)''([0-9]{2})"([0-9])$', 2)::double
         + regexp_extract(rt, '^([0-9]+)''([0-9]{2})"([0-9])$', 3)::double / 10 end race_seconds,
       case f when '01' then 10 when '02' then 8 when '03' then 6 when '04' then 4 when '05' then 2
              when '06' then 1 else 0 end points,
       f not in ('K0','K1') counts_as_start
from x
"""
