"""Streaming jobs: same final tables for any batch split, redelivery and restart.

Each test splits a feed into part files, delivers some twice, streams the
first files, stops, drops in the rest and restarts from the checkpoint,
then compares the final table with a direct computation over the feed.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from wakeline.sources import SCHEMAS
from wakeline.streaming import jobs

from conftest import assert_same_rows, duck


def split_feed(root: str, name: str, parts: int, folder: Path, redeliver: int = 1) -> list[Path]:
    """Cut a feed into ``parts`` files in stored order; repeat one slice as a redelivery."""
    table = pq.read_table(Path(root) / f"{name}.parquet")
    n = table.num_rows
    step = max(1, -(-n // parts))
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        p = folder / f"part-{i:03d}.parquet"
        files.append((p, chunk))
    for j in range(redeliver):
        files.append((folder / f"part-{parts + j:03d}.parquet", files[j][1]))
    return files


def deliver(files, upto):
    for p, chunk in files[:upto]:
        if not p.exists():
            pq.write_table(chunk, p)


def run_twice(spark, root, name, starter, parts=4):
    folder = Path(tempfile.mkdtemp(prefix=f"stream-{name}-"))
    src = folder / "in"
    src.mkdir()
    files = split_feed(root, name, parts, src)
    base = tempfile.mkdtemp(prefix=f"stream-{name}-out-")
    paths = jobs.StreamPaths(table=f"{base}/table", checkpoint=f"{base}/ck", seen=f"{base}/seen")
    deliver(files, 2)
    starter(spark, str(src), paths, file_glob="*.parquet", max_files_per_trigger=1)
    deliver(files, len(files))
    starter(spark, str(src), paths, file_glob="*.parquet", max_files_per_trigger=1)
    return paths


def test_odds_ingest_drops_redeliveries_and_survives_restart(spark, odd):
    paths = run_twice(spark, odd, "odds_snaps", jobs.start_odds_ingest)
    got = jobs.read_odds_snapshots(spark, paths.table).toPandas()
    want = duck(odd, """select distinct race_date, venue_id, race_no, bet_type, combination, odds,
                               odds_high, taken_at, received_at,
                               epoch_us(received_at - taken_at) / 1e6 lag_seconds
                        from odds_snaps""")
    assert_same_rows(got, want[list(got.columns)])


def test_odds_alerts_in_any_split(spark, odd):
    paths = run_twice(spark, odd, "odds_snaps", jobs.start_odds_watch)
    assert_same_rows(jobs.read_alerts(spark, paths.table).toPandas(), duck(odd, jobs.ODDS_CRASH_ALERTS_SQL))


def test_late_page_withdraws_an_alert(spark, tmp_path):
    """Made-up polls: a corrected second poll arrives after the alert it caused."""
    day = dt.date(2024, 1, 1)
    at = lambda minute: dt.datetime(2024, 1, 1, 12, minute)
    schema = SCHEMAS["odds_snaps"]
    table = str(tmp_path / "alerts")

    def deliver_row(minute, received, odds):
        row = (day, 1, 1, "win", "1", odds, None, at(minute), at(received))
        jobs.watch_odds_batch(spark, spark.createDataFrame([row], schema), table)
        return [(a.alert_at, a.odds, a.peak_odds) for a in jobs.read_alerts(spark, table).collect()]

    assert deliver_row(2, 2, 4.0) == []
    assert deliver_row(1, 3, 8.0) == [(at(2), 4.0, 8.0)]
    assert deliver_row(2, 5, 4.1) == []
    assert deliver_row(2, 4, 1.0) == []
    assert deliver_row(3, 6, None) == []


def test_current_odds_upsert(spark, odd):
    paths = run_twice(spark, odd, "odds_snaps", jobs.start_odds_latest)
    got = jobs.read_current_odds(spark, paths.table).toPandas()
    want = duck(odd, """
        with r as (select *, row_number() over (
                     partition by race_date, venue_id, race_no, bet_type, combination
                     order by taken_at desc, received_at desc, odds desc nulls last,
                              odds_high desc nulls last) rn from odds_snaps),
        c as (select race_date, venue_id, race_no, bet_type, combination,
                     count(distinct taken_at) snapshots, max(received_at) last_received_at
              from odds_snaps group by all)
        select r.race_date, r.venue_id, r.race_no, r.bet_type, r.combination, r.odds, r.odds_high,
               r.taken_at, c.snapshots, c.last_received_at
        from r join c using (race_date, venue_id, race_no, bet_type, combination) where rn = 1""")
    assert_same_rows(got, want[list(got.columns)])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_results_board(spark, request, which):
    root = request.getfixturevalue(which)
    paths = run_twice(spark, root, "race_results", jobs.start_results_board, parts=3)
    got = jobs.read_board(spark, paths.table).toPandas()
    want = duck(root, """
        with r as (select distinct * from race_results)
        select race_date, venue_id,
               count(distinct case when trim(finish) = '01' then race_no end) races_settled,
               count(distinct case when trim(finish) = '01' and lane = 1 then race_no end) lane1_wins,
               count(case when trim(finish) = 'F' then 1 end) flying,
               max(case when trim(finish) = '01' then race_no end) last_settled
        from r group by 1, 2""")
    assert_same_rows(got, want[list(got.columns)])


def test_arrival_windows(spark, odd):
    paths = run_twice(spark, odd, "odds_snaps", jobs.start_arrival_windows)
    got = jobs.read_windows(spark, paths.table).toPandas()
    want = duck(odd, """
        with o as (select distinct * from odds_snaps),
        w as (select venue_id, time_bucket(interval 10 minute, taken_at) window_start, received_at
              from o)
        select venue_id, window_start,
               sum(case when received_at <= window_start + interval 70 minute then 1 else 0 end)::bigint "rows",
               sum(case when received_at <= window_start + interval 70 minute then 0 else 1 end)::bigint dropped
        from w group by 1, 2""")
    assert_same_rows(got, want[list(got.columns)])


@pytest.mark.parametrize("job", [jobs.odds_stream_ingest, jobs.odds_latest_upsert,
                                 jobs.live_results_board, jobs.odds_arrival_windows, jobs.odds_crash_alerts])
def test_feeds_stored_as_folders_and_empty_feeds(spark, odd, tmp_path, job):
    """A feed gives the same table as one file, as a folder and as a partitioned folder."""
    want = job(spark, odd)
    for kind in ("parts", "dates", "empty"):
        for name in ("odds_snaps", "race_results"):
            feed = spark.read.parquet(f"{odd}/{name}.parquet")
            if kind == "dates":
                feed.write.partitionBy("race_date").parquet(str(tmp_path / kind / f"{name}.parquet"))
            else:
                rows = feed.filter("false") if kind == "empty" else feed.repartition(2)
                rows.write.parquet(str(tmp_path / kind / f"{name}.parquet"))
        got = job(spark, str(tmp_path / kind))
        assert got.dtypes == want.dtypes
        if kind == "empty":
            assert got.count() == 0
        else:
            assert_same_rows(got.toPandas(), want.toPandas())
