"""Self-contained race records, as a results site serves them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import latest_by
from ..session import work_dir
from .base import RK, RLK, RaceData

# Microseconds survive only if they are asked for.
TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _boats(d: RaceData) -> DataFrame:
    """Per race, its boats by lane: programme, exhibition and result side by side."""
    card = latest_by(d.raw("card_entries"), RLK, ["fetched_at", "racer_id", "motor_no"], ["racer_id", "motor_no"])
    card = card.withColumnRenamed("racer_id", "card_racer_id")
    run = latest_by(d.raw("exhibitions"), RLK, [
        "published_at", F.col("exhibition_time").isNotNull(), -F.col("exhibition_time")], ["exhibition_time"])
    result = F.struct("racer_id", "course", R.finish_code().alias("finish"))
    results = d.raw("race_results").groupBy(*RLK).agg(F.min(result).alias("least"), F.max(result).alias("most"))
    # Rows of a lane that contradict each other say nothing.
    results = results.select(*RLK, F.when(F.col("least").eqNullSafe(F.col("most")), F.col("most")).alias("result"))
    boats = card.join(results, RLK, "full").join(run, RLK, "left").select(*RK, F.struct(
        "lane", "card_racer_id", "motor_no", "exhibition_time", "result.racer_id", "result.course",
        "result.finish").alias("boat"))
    return boats.groupBy(*RK).agg(F.array_sort(F.collect_list("boat")).alias("boats"))


def build_dossiers(d: RaceData) -> DataFrame:
    """One record per race that any feed but the exhibitions knows, with its boats and payouts inside."""
    card = latest_by(d.raw("race_cards"), RK, ["fetched_at", "deadline_at", "race_name"], ["race_name", "deadline_at"])
    report = latest_by(d.raw("race_reports"), RK, ["revision", "published_at", "status"], ["status"])
    paid = F.struct(R.bet_type().alias("bet_type"), F.trim("combination").alias("combination"), "payout_yen")
    payouts = d.raw("payouts").groupBy(*RK).agg(F.array_sort(F.collect_set(paid)).alias("payouts"))
    races = reduce(lambda a, b: a.join(b, RK, "full"), [card, report, _boats(d), payouts])
    return races.select(*RK, "race_name", "deadline_at", "status", *[
        F.coalesce(c, F.array().cast(races.schema[c].dataType)).alias(c) for c in ("boats", "payouts")])


def write_dossiers(dossiers: DataFrame, path: str) -> DataFrame:
    """Write records as JSON lines, one folder for each race date, and return them as stored."""
    dossiers.write.partitionBy("race_date").options(**TIMES, ignoreNullFields=False).json(path)
    return dossiers.sparkSession.read.schema(dossiers.schema).options(**TIMES).json(path).select(*dossiers.columns)


def race_dossiers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every race's record below ``folder`` (default: a scratch one) and return the records."""
    return write_dossiers(build_dossiers(RaceData(spark, root)), folder or f"{work_dir(spark, 'dossiers')}/races")


RACE_DOSSIERS_SQL = """
with card as (select race_date, venue_id, race_no, race_name, deadline_at from race_cards
              qualify row_number() over (partition by race_date, venue_id, race_no
                        order by fetched_at desc, deadline_at desc, race_name desc) = 1),
report as (select race_date, venue_id, race_no, status from race_reports
           qualify row_number() over (partition by race_date, venue_id, race_no
                     order by revision desc, published_at desc, status desc) = 1),
line as (select race_date, venue_id, race_no, lane, racer_id card_racer_id, motor_no from card_entries
         qualify row_number() over (partition by race_date, venue_id, race_no, lane
                   order by fetched_at desc, racer_id desc, motor_no desc) = 1),
run as (select race_date, venue_id, race_no, lane, exhibition_time from exhibitions
        qualify row_number() over (partition by race_date, venue_id, race_no, lane
                  order by published_at desc, exhibition_time nulls last) = 1),
result as (select race_date, venue_id, race_no, lane, count(distinct (racer_id, course, trim(finish))) = 1 agreed,
                  case when agreed then any_value(racer_id) end racer_id,
                  case when agreed then any_value(course) end course,
                  case when agreed then any_value(trim(finish)) end finish
           from race_results group by race_date, venue_id, race_no, lane),
boat as (select race_date, venue_id, race_no,
                list({lane: lane, card_racer_id: card_racer_id, motor_no: motor_no, exhibition_time: exhibition_time,
                      racer_id: racer_id, course: course, finish: finish} order by lane) boats
         from line full join result using (race_date, venue_id, race_no, lane)
              left join run using (race_date, venue_id, race_no, lane) group by all),
paid as (select race_date, venue_id, race_no,
                list({bet_type: bet_type, combination: combination, payout_yen: payout_yen}
                     order by bet_type, combination, payout_yen) payouts
         from (select distinct race_date, venue_id, race_no, lower(trim(bet_type)) bet_type,
                               trim(combination) combination, payout_yen from payouts) group by all)
select race_date, venue_id, race_no, race_name, deadline_at, status, coalesce(boats, []) boats, coalesce(payouts, []) payouts
from card full join report using (race_date, venue_id, race_no) full join boat using (race_date, venue_id, race_no)
     full join paid using (race_date, venue_id, race_no)
"""
