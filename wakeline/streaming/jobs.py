"""Structured Streaming jobs over the odds and results feeds.

Every job reads a feed folder with ``readStream`` and writes with
``foreachBatch`` into Parquet tables partitioned by ``race_date``.  Each
batch is written idempotently: a replayed batch (after an executor or
driver failure, before its offsets were committed) leaves the tables as
they were, and any split of the input into batches gives the same final
tables.  Progress is kept in the query's checkpoint location, so a stopped
job restarts where it left off.

No job keeps unbounded streaming state.  Repeated deliveries are recognised
against the rows already stored for the same race dates, and per-key
results are merged into the touched partitions only.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import latest_by
from ..session import ensure_checkpoint_dir, work_dir
from ..sources import RACE_KEY, append_partitioned, read_stream, write_partitioned
from ..sources.packed import (ALERTS_SCHEMA, LATEST_SCHEMA, PACKED_SCHEMA, by_race, distinct_sizes, packed, race_alerts,
                              race_latest)
from ..sources.pages import distinct_odds
from ..sources.upsert import table_exists, touched_partitions, upsert_partitions

RK = list(RACE_KEY)
COMBO = RK + ["bet_type", "combination"]


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output tables and its checkpoint."""

    table: str
    checkpoint: str
    seen: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = work_dir(spark, name)
        return cls(table=f"{base}/table", checkpoint=f"{base}/_checkpoint", seen=f"{base}/seen")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         name: str | None = None):
    writer = (stream.writeStream.foreachBatch(handler)
                    .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def polled_between(batch: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """First and last poll time of a batch of odds rows."""
    return tuple(batch.agg(F.min("taken_at"), F.max("taken_at")).first())


def polled_at(moment: dt.datetime | None) -> Column:
    """A poll time as a literal without time zone, whatever the session's is."""
    return F.lit(None if moment is None else moment.isoformat(sep=" ")).cast("timestamp_ntz")


def append_new_rows(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append the batch's odds rows that are not already stored.

    A repeated row was taken at the same time.  So stored rows are read only for the
    race dates and the span of poll times in the batch.  Rows differing only in a null
    column stay apart, and a replayed batch appends nothing.  Rows are written in the order in which
    they came: a feed arrives by time, so each task writes to few dates.
    """
    known = None
    if table_exists(spark, path):
        first, last = polled_between(batch)
        known = touched_partitions(spark.read.parquet(path).select(*batch.columns), batch)
        known = known.filter(F.col("taken_at").between(polled_at(first), polled_at(last)))
    append_partitioned(distinct_odds(batch, known), path)


def append_new_pages(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append the batch's odds rows, packed by page, without the pages that are already stored.

    A page that was stored in other parts is stored again, so readers count different rows.
    """
    pages = packed(batch)
    if table_exists(spark, path):
        first, last = polled_between(batch)
        known = touched_partitions(read_pages(spark, path), batch)
        known = known.filter(F.col("taken_at").between(polled_at(first), polled_at(last)))
        pages = pages.subtract(known).repartition("race_date")
    pages.write.mode("append").partitionBy("race_date").parquet(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    pages = spark.read.schema(PACKED_SCHEMA).parquet(path)
    return pages.select(*[c.split()[0] for c in PACKED_SCHEMA.split(", ")])


# -- odds ingest -------------------------------------------------------------

INGEST_COLUMNS = COMBO + ["odds", "odds_high", "taken_at", "received_at", "lag_seconds"]


def ingest_odds_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    ensure_checkpoint_dir(spark)
    rows = batch.withColumn("lag_seconds", R.seconds_between("taken_at", "received_at"))
    append_new_rows(spark, rows.select(*INGEST_COLUMNS), table)


def start_odds_ingest(spark: SparkSession, folder: str, paths: StreamPaths,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Stream odds snapshots into the snapshot table, dropping repeated deliveries."""
    stream = read_stream(spark, folder, "odds_snaps", file_glob, max_files_per_trigger)
    return _run(stream, lambda df, _id: ingest_odds_batch(spark, df, paths.table),
                paths.checkpoint, available_now)


def read_odds_snapshots(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*INGEST_COLUMNS)


ODDS_STREAM_INGEST_SCHEMA = ("race_date date, venue_id int, race_no int, bet_type string, combination string, "
                             "odds double, odds_high double, taken_at timestamp_ntz, received_at timestamp_ntz, "
                             "lag_seconds double")


def odds_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot table built by streaming every odds page of a data root."""
    paths = StreamPaths.fresh(spark, "odds_snapshots")
    start_odds_ingest(spark, root, paths)
    return read_odds_snapshots(spark, paths.table) if table_exists(spark, paths.table) else spark.createDataFrame([], ODDS_STREAM_INGEST_SCHEMA)


# -- current odds upsert -------------------------------------------------------

LATEST_COLUMNS = COMBO + ["odds", "odds_high", "taken_at", "snapshots", "last_received_at"]
_STATE_COLUMNS = COMBO + ["__best", "__polls", "last_received_at"]


def _latest_state(rows: DataFrame) -> DataFrame:
    """Per combination: best snapshot, distinct poll times, last arrival."""
    return by_race(packed(rows), race_latest, LATEST_SCHEMA)


def _merge_latest(rows: DataFrame) -> DataFrame:
    """Combine stored and new per-combination states (idempotent, order-free)."""
    return (rows.groupBy(*COMBO)
                .agg(F.max("__best").alias("__best"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("__polls"))))
                      .alias("__polls"),
                     F.max("last_received_at").alias("last_received_at")))


def upsert_latest_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge one batch of snapshots into the current-odds table.

    A snapshot replaces the stored one only when its (taken_at, received_at)
    is greater, so a late page never overwrites a later poll.
    """
    upsert_partitions(spark, table, _latest_state(batch).select(*_STATE_COLUMNS), _merge_latest)


def read_current_odds(spark: SparkSession, table: str) -> DataFrame:
    s = spark.read.parquet(table)
    return s.select(*COMBO, F.col("__best.odds").alias("odds"),
                    F.col("__best.odds_high").alias("odds_high"),
                    F.col("__best.taken_at").alias("taken_at"),
                    F.size("__polls").cast("long").alias("snapshots"), "last_received_at")


def start_odds_latest(spark: SparkSession, folder: str, paths: StreamPaths,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    stream = read_stream(spark, folder, "odds_snaps", file_glob, max_files_per_trigger)
    return _run(stream, lambda df, _id: upsert_latest_batch(spark, df, paths.table),
                paths.checkpoint, available_now)


ODDS_LATEST_UPSERT_SCHEMA = ("race_date date, venue_id int, race_no int, bet_type string, combination string, "
                             "odds double, odds_high double, taken_at timestamp_ntz, snapshots bigint, "
                             "last_received_at timestamp_ntz")


def odds_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current-odds table: the most recent snapshot of every race and combination."""
    paths = StreamPaths.fresh(spark, "current_odds")
    start_odds_latest(spark, root, paths)
    return read_current_odds(spark, paths.table) if table_exists(spark, paths.table) else spark.createDataFrame([], ODDS_LATEST_UPSERT_SCHEMA)


# -- odds crash alerts -------------------------------------------------------------

def watch_odds_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Store one batch of snapshots and look for alerts again on the race dates that it touches.

    All polls are kept beside the alerts, in ``<table>_polls``, so that a late page can add,
    correct or withdraw an alert.  The table has one row for every race, also without alerts.
    """
    ensure_checkpoint_dir(spark)
    priced, polls = batch.filter("odds is not null"), f"{table}_polls"
    append_new_pages(spark, priced, polls)
    if table_exists(spark, polls):
        races = by_race(touched_partitions(read_pages(spark, polls), priced), race_alerts, ALERTS_SCHEMA)
        write_partitioned(races, table)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    alerts = spark.read.schema(ALERTS_SCHEMA).parquet(table).select(*RK, F.inline("alerts"))
    return alerts.select(*COMBO, "alert_at", "odds", "peak_odds")


def start_odds_watch(spark: SparkSession, folder: str, paths: StreamPaths,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    stream = read_stream(spark, folder, "odds_snaps", file_glob, max_files_per_trigger)
    return _run(stream, lambda df, _id: watch_odds_batch(spark, df, paths.table),
                paths.checkpoint, available_now)


ODDS_CRASH_ALERTS_SCHEMA = ("race_date date, venue_id int, race_no int, bet_type string, combination string, "
                            "alert_at timestamp_ntz, odds double, peak_odds double")


def odds_crash_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Combinations whose odds fell to half their earlier peak, a sign of sudden heavy betting."""
    paths = StreamPaths.fresh(spark, "odds_alerts")
    start_odds_watch(spark, root, paths)
    if not table_exists(spark, paths.table):
        return spark.createDataFrame([], ODDS_CRASH_ALERTS_SCHEMA)
    return read_alerts(spark, paths.table)


ODDS_CRASH_ALERTS_SQL = """
with polls as (select * from odds_snaps where odds is not null
               qualify row_number() over (partition by race_date, venue_id, race_no, bet_type, combination, taken_at
                         order by received_at desc, odds desc) = 1),
peaks as (select *, max(odds) over (partition by race_date, venue_id, race_no, bet_type, combination
                      order by taken_at rows between unbounded preceding and 1 preceding) peak_odds from polls)
select race_date, venue_id, race_no, bet_type, combination, taken_at alert_at, odds, peak_odds
from peaks where odds <= peak_odds / 2
qualify row_number() over (partition by race_date, venue_id, race_no, bet_type, combination order by taken_at) = 1
"""


# -- live results board ----------------------------------------------------------

BOARD_COLUMNS = ["race_date", "venue_id", "races_settled", "lane1_wins", "flying",
                 "last_settled"]


def _board_state(rows: DataFrame) -> DataFrame:
    f = R.finish_code()
    settled = F.when(f == "01", F.col("race_no"))
    lane1 = F.when((f == "01") & (F.col("lane") == 1), F.col("race_no"))
    flying = F.when(f == "F", F.struct(*[F.col(c) for c in rows.columns]).cast("string"))
    return (rows.groupBy("race_date", "venue_id")
                .agg(F.array_sort(F.collect_set(settled)).alias("__settled"),
                     F.array_sort(F.collect_set(lane1)).alias("__lane1"),
                     F.array_sort(F.collect_set(flying)).alias("__flying")))


def _merge_board(rows: DataFrame) -> DataFrame:
    def union(c):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)

    return rows.groupBy("race_date", "venue_id").agg(union("__settled"), union("__lane1"),
                                                     union("__flying"))


def update_board_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge one batch of results into the race-day board.

    The board keeps, per venue-day, the sets of settled races, lane-1 wins
    and flying-start rows (at most a few dozen entries), so a row seen twice
    counts once and merges commute.
    """
    upsert_partitions(spark, table, _board_state(batch.distinct()), _merge_board)


def read_board(spark: SparkSession, table: str) -> DataFrame:
    s = spark.read.parquet(table)
    return s.select("race_date", "venue_id",
                    F.size("__settled").cast("long").alias("races_settled"),
                    F.size("__lane1").cast("long").alias("lane1_wins"),
                    F.size("__flying").cast("long").alias("flying"),
                    F.array_max("__settled").alias("last_settled"))


def start_results_board(spark: SparkSession, folder: str, paths: StreamPaths,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    stream = read_stream(spark, folder, "race_results", file_glob, max_files_per_trigger)
    return _run(stream, lambda df, _id: update_board_batch(spark, df, paths.table),
                paths.checkpoint, available_now)


LIVE_RESULTS_BOARD_SCHEMA = ("race_date date, venue_id int, races_settled bigint, lane1_wins bigint, "
                             "flying bigint, last_settled int")


def live_results_board(spark: SparkSession, root: str) -> DataFrame:
    """Race-day board per venue and date, maintained from the results stream."""
    paths = StreamPaths.fresh(spark, "results_board")
    start_results_board(spark, root, paths)
    return read_board(spark, paths.table) if table_exists(spark, paths.table) else spark.createDataFrame([], LIVE_RESULTS_BOARD_SCHEMA)


# -- odds arrival windows ----------------------------------------------------------

WINDOW_MINUTES = 10
ALLOWED_LATENESS_MINUTES = 60


def _window_counts(pages: DataFrame) -> DataFrame:
    """Per race date, venue and ten-minute window: on-time and late distinct rows."""
    start = F.window("taken_at", f"{WINDOW_MINUTES} minutes").start
    end = start + F.expr(f"INTERVAL {WINDOW_MINUTES + ALLOWED_LATENESS_MINUTES} MINUTES")
    on_time = F.col("received_at") <= end
    tagged = distinct_sizes(pages).withColumn("window_start", start).withColumn("__ok", on_time)
    return (tagged.groupBy("race_date", "venue_id", "window_start")
                  .agg(F.sum(F.when(F.col("__ok"), F.col("size")).otherwise(0)).cast("long").alias("rows"),
                       F.sum(F.when(F.col("__ok"), 0).otherwise(F.col("size"))).cast("long").alias("dropped")))


def count_windows_batch(spark: SparkSession, batch: DataFrame, paths: StreamPaths) -> None:
    """Record the batch's new rows, then recount the windows it touched.

    Counts are rebuilt from the stored distinct rows, so a replayed batch
    recomputes the same numbers.  A window's rows only grow in number, so the greater
    count of a window is the later one.
    """
    ensure_checkpoint_dir(spark)
    append_new_pages(spark, batch, paths.seen)
    first, last = polled_between(batch)
    if first is None:    # the batch has no row
        return
    size = dt.timedelta(minutes=WINDOW_MINUTES)
    seen = touched_partitions(read_pages(spark, paths.seen), batch)
    # Whole windows, and parts of others at both ends, whose lower counts lose against stored ones.
    near = seen.filter(F.col("taken_at").between(polled_at(first - size), polled_at(last + size)))
    upsert_partitions(spark, paths.table, _window_counts(near), lambda counts: latest_by(
        counts, ["race_date", "venue_id", "window_start"], [F.col("rows") + F.col("dropped")]))


def read_windows(spark: SparkSession, table: str) -> DataFrame:
    s = spark.read.parquet(table)
    return (s.groupBy("venue_id", "window_start")
             .agg(F.sum("rows").alias("rows"), F.sum("dropped").alias("dropped")))


def start_arrival_windows(spark: SparkSession, folder: str, paths: StreamPaths,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    stream = read_stream(spark, folder, "odds_snaps", file_glob, max_files_per_trigger)
    return _run(stream, lambda df, _id: count_windows_batch(spark, df, paths),
                paths.checkpoint, available_now)


ODDS_ARRIVAL_WINDOWS_SCHEMA = ("venue_id int, window_start timestamp_ntz, rows bigint, dropped bigint")


def odds_arrival_windows(spark: SparkSession, root: str) -> DataFrame:
    """Odds rows per venue in ten-minute poll windows, late arrivals dropped."""
    paths = StreamPaths.fresh(spark, "odds_arrival_windows")
    start_arrival_windows(spark, root, paths)
    return read_windows(spark, paths.table) if table_exists(spark, paths.table) else spark.createDataFrame([], ODDS_ARRIVAL_WINDOWS_SCHEMA)
