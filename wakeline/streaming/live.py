"""Streaming jobs that watch races while they are bet on and run.

Like the other streaming jobs, these merge every batch into Parquet tables
partitioned by ``race_date``.  What they keep for a race is bounded, and merging
it doesn't depend on the order or number of deliveries.  So no query holds
state in memory, and past races cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import latest_by
from ..sources import RACE_KEY, read_stream, read_table
from ..sources.upsert import table_exists, upsert_partitions
from .jobs import StreamPaths, _run

RK = list(RACE_KEY)
RLK = RK + ["lane"]

# -- results beside odds -----------------------------------------------------------

_RESULT = "struct<racer_id: bigint, finish: string>"
_ODDS = "struct<taken_at: timestamp_ntz, received_at: timestamp_ntz, odds: double>"
LIVE_RESULT_ODDS_SCHEMA = ("race_date date, venue_id int, race_no int, lane int, racer_id bigint, finish string, "
                           "odds double, taken_at timestamp_ntz")


def result_events(results: DataFrame) -> DataFrame:
    """Results as events of a race and lane."""
    return results.select(*RLK, F.struct("racer_id", R.finish_code().alias("finish")).cast(_RESULT).alias("result"),
                          F.lit(None).cast(_ODDS).alias("snapshot"))


def win_odds_events(odds: DataFrame) -> DataFrame:
    """Win-odds snapshots as events of a race and lane."""
    name = F.trim("combination")
    win = odds.filter(R.bet_type() == "win").withColumn("lane", name.try_cast("int"))
    return win.filter(F.col("lane").cast("string") == name).select(
        *RLK, F.lit(None).cast(_RESULT).alias("result"), F.struct("taken_at", "received_at", "odds").alias("snapshot"))


def _boats(events: DataFrame) -> DataFrame:
    """Per race and lane: the different results seen, and the last snapshot."""
    return events.groupBy(*RLK).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("results")))).alias("results"),
                                    F.max("snapshot").alias("snapshot"))


def join_result_odds_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge a batch of result and odds events into the joined table."""
    boats = batch.groupBy(*RLK).agg(F.collect_set("result").alias("results"), F.max("snapshot").alias("snapshot"))
    upsert_partitions(spark, table, boats, _boats)


def read_result_odds(spark: SparkSession, table: str) -> DataFrame:
    boats = spark.read.parquet(table).select(*RLK, F.explode("results").alias("result"), "snapshot")
    return boats.select(*RLK, "result.racer_id", "result.finish", "snapshot.odds", "snapshot.taken_at")


def start_result_odds(spark: SparkSession, results_folder: str, odds_folder: str, paths: StreamPaths,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Join the results stream with the odds stream.

    Both feed one query with one checkpoint.  Either may run ahead of the other:
    a boat's odds wait in the table for its result, and a result for later odds.
    """
    results = read_stream(spark, results_folder, "race_results", file_glob, max_files_per_trigger)
    odds = read_stream(spark, odds_folder, "odds_snaps", file_glob, max_files_per_trigger)
    return _run(result_events(results).unionByName(win_odds_events(odds)),
                lambda df, _id: join_result_odds_batch(spark, df, paths.table), paths.checkpoint, available_now)


def live_result_odds(spark: SparkSession, root: str) -> DataFrame:
    """Every boat's result beside the last win odds it had, kept up by two streams."""
    paths = StreamPaths.fresh(spark, "result_odds")
    start_result_odds(spark, root, root, paths)
    if not table_exists(spark, paths.table):
        return spark.createDataFrame([], LIVE_RESULT_ODDS_SCHEMA)
    return read_result_odds(spark, paths.table)


LIVE_RESULT_ODDS_SQL = """
with last_odds as (select race_date, venue_id, race_no, trim(combination) lane, odds, taken_at from odds_snaps
                   where lower(trim(bet_type)) = 'win'
                   qualify row_number() over (partition by race_date, venue_id, race_no, trim(combination)
                             order by taken_at desc, received_at desc, odds desc nulls last) = 1)
select r.*, o.odds, o.taken_at
from (select distinct race_date, venue_id, race_no, lane, racer_id, trim(finish) finish from race_results) r
     left join last_odds o on o.race_date = r.race_date and o.venue_id = r.venue_id and o.race_no = r.race_no
          and o.lane = r.lane::varchar
"""


# -- odds that stop arriving ---------------------------------------------------------

MARKET = RK + ["bet_type"]
STALE_MINUTES = 5
STALE_ODDS_ALERTS_SCHEMA = ("race_date date, venue_id int, race_no int, bet_type string, alert_at timestamp_ntz, "
                            "newest_taken_at timestamp_ntz, cleared_at timestamp_ntz")


def _newer_polls(rows: DataFrame) -> DataFrame:
    """Per race and bet type, the arrivals that brought a newer poll than all before them.

    There are at most as many as polls, a few dozen.
    """
    merged = rows.groupBy(*MARKET).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("arrivals")))).alias("all"))
    nothing = F.slice("all", 1, 0)
    newer = F.aggregate("all", nothing, lambda seen, a: F.when(
        F.coalesce(a["taken_at"] <= F.try_element_at(seen, F.lit(-1))["taken_at"], F.lit(False)), seen)
        .otherwise(F.concat(seen, F.array(a))))
    return merged.select(*MARKET, newer.alias("arrivals"))


def watch_arrivals_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge one batch of odds pages into the arrivals kept for each race and bet type."""
    pages = (batch.groupBy(*RK, R.bet_type().alias("bet_type"), "received_at").agg(F.max("taken_at").alias("taken_at"))
             .groupBy(*MARKET).agg(F.collect_set(F.struct("received_at", "taken_at")).alias("arrivals")))
    upsert_partitions(spark, table, pages, _newer_polls)


def stale_stretches(arrivals: DataFrame, deadlines: DataFrame) -> DataFrame:
    """The stretches without fresh odds that begin before betting closes.

    A poll's arrival already tells when its odds will be stale: an alert needs no further
    event, and the next fresh poll withdraws it if it comes in time.  While betting is
    open, alerts whose ``alert_at`` is still to come are not due yet.
    """
    limit = F.expr(f"INTERVAL {STALE_MINUTES} MINUTES")
    fresh = F.filter("arrivals", lambda a: a["received_at"] <= a["taken_at"] + limit)
    first = F.get("arrivals", F.lit(0))
    found = arrivals.withColumns({"fresh": fresh, "first": first})

    def alert(at, newest, cleared):
        return F.struct(at.alias("alert_at"), newest.alias("newest_taken_at"), cleared.alias("cleared_at"))

    late_start = F.array(alert(F.col("first.received_at"), F.col("first.taken_at"), F.get("fresh", F.lit(0))["received_at"]))
    after = F.transform("fresh", lambda a, i: alert(a["taken_at"] + limit, a["taken_at"],
                                                    F.get("fresh", i + 1)["received_at"]))
    stale = F.filter(after, lambda x: F.coalesce(x["cleared_at"] > x["alert_at"], F.lit(True)))
    is_late = F.col("first.received_at") > F.col("first.taken_at") + limit
    stretches = found.select(*MARKET, F.inline(F.when(is_late, F.concat(late_start, stale)).otherwise(stale)))
    return (stretches.join(deadlines, RK).filter("alert_at < deadline_at")
            .withColumn("cleared_at", F.when(F.col("cleared_at") < F.col("deadline_at"), F.col("cleared_at")))
            .drop("deadline_at"))


def start_stale_odds_watch(spark: SparkSession, folder: str, paths: StreamPaths,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    stream = read_stream(spark, folder, "odds_snaps", file_glob, max_files_per_trigger)
    return _run(stream, lambda df, _id: watch_arrivals_batch(spark, df, paths.table), paths.checkpoint, available_now)


def read_stale_alerts(spark: SparkSession, table: str, cards: DataFrame) -> DataFrame:
    """The alerts of all races with a card, whose latest fetch says when betting closes."""
    deadlines = latest_by(cards, RK, ["fetched_at", "deadline_at"], ["deadline_at"])
    return stale_stretches(spark.read.parquet(table), deadlines)


def stale_odds_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every time that the newest odds of a race were over five minutes old while betting was open."""
    paths = StreamPaths.fresh(spark, "odds_arrivals")
    start_stale_odds_watch(spark, root, paths)
    if not table_exists(spark, paths.table):
        return spark.createDataFrame([], STALE_ODDS_ALERTS_SCHEMA)
    return read_stale_alerts(spark, paths.table, read_table(spark, root, "race_cards"))


STALE_ODDS_ALERTS_SQL = """
with pages as (select race_date, venue_id, race_no, lower(trim(bet_type)) bet_type, received_at, max(taken_at) taken_at
               from odds_snaps group by all),
polls as (select * from pages
          qualify coalesce(taken_at > max(taken_at) over (partition by race_date, venue_id, race_no, bet_type
                            order by received_at rows between unbounded preceding and 1 preceding), true)),
marked as (select *, received_at <= taken_at + interval 5 minutes fresh,
                  row_number() over (partition by race_date, venue_id, race_no, bet_type order by received_at) = 1 opening
           from polls),
stretches as (select *, case when fresh then taken_at + interval 5 minutes else received_at end alert_at,
                     min(case when fresh then received_at end) over (partition by race_date, venue_id, race_no, bet_type
                       order by received_at rows between 1 following and unbounded following) next_fresh
              from marked),
card as (select race_date, venue_id, race_no, deadline_at from race_cards
         qualify row_number() over (partition by race_date, venue_id, race_no
                   order by fetched_at desc, deadline_at desc) = 1)
select race_date, venue_id, race_no, bet_type, alert_at, taken_at newest_taken_at,
       case when next_fresh < deadline_at then next_fresh end cleared_at
from stretches join card using (race_date, venue_id, race_no)
where (fresh or opening) and coalesce(next_fresh > alert_at, true) and alert_at < deadline_at
"""
