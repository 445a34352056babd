"""Race reports: the revision-aware report table and jobs built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..functions.text import nfkc, nfkc_python
from ..operators.core import latest_by, share
from ..session import work_dir
from ..sources.upsert import upsert_partitions
from .base import RK, RaceData

REPORT_COLUMNS = ["race_date", "venue_id", "race_no", "revision", "status", "technique",
                  "weather", "wind_dir", "wind_mps", "wave_cm", "air_temp_c", "water_temp_c",
                  "refund_lanes", "note", "published_at"]


def normalise_reports(df: DataFrame) -> DataFrame:
    """Refund lanes sorted without repeats; notes trimmed, empty notes null."""
    note = F.trim("note")
    return (df.withColumn("refund_lanes", F.array_sort(F.array_distinct("refund_lanes")))
              .withColumn("note", F.when(note != "", note)))


def newest_revision(df: DataFrame) -> DataFrame:
    """One report per race: highest revision, then latest publication.

    Remaining ties go to the greatest full row, so the choice does not depend
    on arrival order and merging batches in any order agrees with one run.
    """
    return latest_by(df, RK, ["revision", "published_at"]).select(*REPORT_COLUMNS)


def merge_race_reports(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the reports of ``root`` into the report table: the newest revision of each race."""
    table = table or work_dir(spark, "race_reports")
    return merge_report_batch(spark, RaceData(spark, root).raw("race_reports"), table)


def merge_report_batch(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Upsert one batch of reports into the table at ``table`` and return the whole table.

    Only the race dates present in the batch are rewritten.  A lower
    revision arriving after a higher one never replaces it, and merging the
    same batch twice changes nothing.
    """
    rows = normalise_reports(batch.select(*REPORT_COLUMNS))
    upsert_partitions(spark, table, rows, newest_revision)
    return spark.read.schema(rows.schema).parquet(table).select(*REPORT_COLUMNS)


# -- jobs over the newest report --------------------------------------------


def refund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and month: races with refunded boats and boats refunded."""
    rep = RaceData(spark, root).reports().filter(F.col("status") == "final")
    boats = F.coalesce(F.size(F.array_distinct(F.filter("refund_lanes", lambda x: x.isNotNull()))),
                       F.lit(0))
    boats = F.when(F.col("refund_lanes").isNull(), 0).otherwise(boats)
    return (rep.withColumn("__b", boats)
               .withColumn("month", R.month_start())
               .groupBy("venue_id", "month")
               .agg(F.count(F.lit(1)).alias("races"),
                    F.sum(F.when(F.col("__b") > 0, 1).otherwise(0)).cast("long")
                     .alias("races_with_refund"),
                    F.sum("__b").cast("long").alias("refunded_boats")))


REFUND_SUMMARY_SQL = """
with r as (select *, row_number() over (partition by race_date, venue_id, race_no
                                        order by revision desc, published_at desc) rn
           from race_reports),
f as (select venue_id, date_trunc('month', race_date)::date as month,
             coalesce(len(list_distinct(list_filter(refund_lanes, lambda x: x is not null))), 0) b
      from r where rn = 1 and status = 'final')
select venue_id, month, count(*) as races,
       sum(case when b > 0 then 1 else 0 end)::bigint as races_with_refund,
       sum(b)::bigint as refunded_boats
from f group by 1, 2
"""

# Incident words searched for in race notes: capsize, fall overboard,
# contact, engine stall, interference, improper navigation, lap miscount.
INCIDENT_KEYWORDS = ["転覆", "落水", "接触", "エンスト", "妨害", "不良航法", "周回誤認"]


def incident_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per venue, year and incident keyword: races whose note mentions it.

    Notes and keywords are both NFKC-normalised, so full-width and half-width
    spellings of a keyword match alike.
    """
    return count_incidents(RaceData(spark, root).reports())


def count_incidents(reports: DataFrame) -> DataFrame:
    """Incident keyword counts from the newest report of each race."""
    rep = reports.filter(F.col("note").isNotNull())
    keywords = F.array(*[F.lit(nfkc_python(k)) for k in INCIDENT_KEYWORDS])
    notes = rep.select(*RK, nfkc(F.col("note")).alias("__note"))
    hits = (notes.select(*RK, "__note", F.explode(keywords).alias("keyword"))
                 .filter(F.instr("__note", F.col("keyword")) > 0))
    return (hits.groupBy("venue_id", F.year("race_date").alias("year"), "keyword")
                .agg(F.count(F.lit(1)).alias("races")))


def technique_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of winning techniques by venue and the winner's course."""
    d = RaceData(spark, root)
    rep = (d.reports().filter((F.col("status") == "final") & F.col("technique").isNotNull())
            .select(*RK, F.trim("technique").alias("technique")))
    winners = (d.results().filter(R.is_win())
                .groupBy(*RK).agg(F.count(F.lit(1)).alias("__n"),
                                  F.first("course", ignorenulls=True).alias("winner_course"),
                                  F.count("course").alias("__c"))
                .filter((F.col("__n") == 1) & (F.col("__c") == 1)))
    counted = rep.join(winners, RK)
    counts = (counted.groupBy("venue_id", "winner_course", "technique")
                     .agg(F.count(F.lit(1)).alias("races")))
    w = Window.partitionBy("venue_id", "winner_course")
    return counts.withColumn("share", F.col("races") / F.sum("races").over(w))


TECHNIQUE_MIX_SQL = """
with r as (select *, row_number() over (partition by race_date, venue_id, race_no
                                        order by revision desc, published_at desc) rn
           from race_reports),
rep as (select race_date, venue_id, race_no, trim(technique) technique from r
        where rn = 1 and status = 'final' and technique is not null),
res as (select distinct * from race_results),
w as (select race_date, venue_id, race_no, count(*) n, count(course) c, max(course) course
      from res where trim(finish) = '01' group by all),
c as (select rep.venue_id, w.course as winner_course, rep.technique
      from rep join w using (race_date, venue_id, race_no) where w.n = 1 and w.c = 1),
g as (select venue_id, winner_course, technique, count(*) races from c group by all)
select *, races / sum(races) over (partition by venue_id, winner_course) as share from g
"""

# Wind strength bands in metres per second; calm (direction 17) counts as 0.
def wind_band(speed: str = "wind_mps", direction: str = "wind_dir") -> F.Column:
    s = F.col(speed)
    return (F.when((s == 0) | (F.col(direction) == 17), "0")
             .when(s <= 2, "1-2").when(s <= 4, "3-4").when(s >= 5, "5+"))


def wind_lane1_effect(spark: SparkSession, root: str) -> DataFrame:
    """Lane 1's win share by venue water type and wind strength band.

    The venue dimension holds one row per stadium, a fixed set, so joining
    it is a broadcast of a few dozen rows.
    """
    d = RaceData(spark, root)
    rep = (d.reports().filter(F.col("status") == "final")
            .select(*RK, wind_band().alias("wind_band")))
    wins = d.results().filter(R.is_win())
    races = wins.groupBy(*RK).agg(
        F.max(F.when(F.col("lane") == 1, 1).otherwise(0)).alias("__l1"))
    venues = F.broadcast(d.raw("venues").select("venue_id", "water"))
    joined = rep.join(races, RK).join(venues, "venue_id")
    return (joined.groupBy("water", "wind_band")
                  .agg(F.count(F.lit(1)).alias("races"),
                       F.sum("__l1").cast("long").alias("lane1_wins"))
                  .withColumn("win_share", share("lane1_wins", "races")))


WIND_LANE1_EFFECT_SQL = """
with r as (select *, row_number() over (partition by race_date, venue_id, race_no
                                        order by revision desc, published_at desc) rn
           from race_reports),
rep as (select race_date, venue_id, race_no,
               case when wind_mps = 0 or wind_dir = 17 then '0' when wind_mps <= 2 then '1-2'
                    when wind_mps <= 4 then '3-4' when wind_mps >= 5 then '5+' end wind_band
        from r where rn = 1 and status = 'final'),
res as (select distinct * from race_results),
w as (select race_date, venue_id, race_no, max(case when lane = 1 then 1 else 0 end) l1
      from res where trim(finish) = '01' group by all)
select v.water, rep.wind_band, count(*) races, sum(l1)::bigint lane1_wins,
       sum(l1) / count(*) as win_share
from rep join w using (race_date, venue_id, race_no) join venues v using (venue_id)
group by 1, 2
"""


MERGE_RACE_REPORTS_SQL = """
with n as (select race_date, venue_id, race_no, revision, status, technique, weather, wind_dir, wind_mps,
                  wave_cm, air_temp_c, water_temp_c,
                  case when refund_lanes is not null then list_sort(list_distinct(refund_lanes)) end refund_lanes,
                  nullif(trim(note), '') note, published_at from race_reports),
b as (select *, row_number() over (partition by race_date, venue_id, race_no
         order by revision desc, published_at desc, status desc nulls last, technique desc nulls last,
                  weather desc nulls last, wind_dir desc nulls last, wind_mps desc nulls last,
                  wave_cm desc nulls last, air_temp_c desc nulls last, water_temp_c desc nulls last) rn
      from n)
select race_date, venue_id, race_no, revision, status, technique, weather, wind_dir, wind_mps, wave_cm,
       air_temp_c, water_temp_c, refund_lanes, note, published_at from b where rn = 1
"""
