"""Live race jobs: the same tables for any split of either stream, redelivery and restart."""

from __future__ import annotations

import datetime as dt

import pytest

from wakeline.sources import SCHEMAS
from wakeline.streaming import jobs, live

from conftest import assert_same_rows, duck
from test_streaming import deliver, run_twice, split_feed

DAY = dt.date(2024, 1, 1)


def at(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 12, minute, second)


@pytest.mark.parametrize("ahead", ["results", "odds"])
def test_either_stream_may_run_ahead(spark, odd, tmp_path, ahead):
    feeds = {"results": split_feed(odd, "race_results", 3, tmp_path / "results"),
             "odds": split_feed(odd, "odds_snaps", 4, tmp_path / "odds")}
    for name in feeds:
        (tmp_path / name).mkdir()
    paths = jobs.StreamPaths(table=str(tmp_path / "table"), checkpoint=str(tmp_path / "ck"))

    def run():
        live.start_result_odds(spark, str(tmp_path / "results"), str(tmp_path / "odds"), paths,
                               file_glob="*.parquet", max_files_per_trigger=1)

    deliver(feeds[ahead], 2)
    run()
    for files in feeds.values():
        deliver(files, len(files))
    run()
    assert_same_rows(live.read_result_odds(spark, paths.table).toPandas(), duck(odd, live.LIVE_RESULT_ODDS_SQL))


def test_stale_alerts_in_any_split(spark, odd):
    paths = run_twice(spark, odd, "odds_snaps", live.start_stale_odds_watch)
    cards = spark.read.parquet(f"{odd}/race_cards.parquet")
    assert_same_rows(live.read_stale_alerts(spark, paths.table, cards).toPandas(), duck(odd, live.STALE_ODDS_ALERTS_SQL))


def test_silence_raises_an_alert_that_only_fresh_odds_clear(spark, tmp_path):
    """Made-up pages (taken, received) of one race whose betting closes at 12:40."""
    table = str(tmp_path / "arrivals")
    cards = spark.createDataFrame([(DAY, 1, 1, at(40), at(0))], "race_date date, venue_id int, race_no int, "
                                  "deadline_at timestamp_ntz, fetched_at timestamp_ntz")

    def page(taken, received):
        row = (DAY, 1, 1, " WIN", "1", 2.0, None, taken, received)
        live.watch_arrivals_batch(spark, spark.createDataFrame([row], SCHEMAS["odds_snaps"]), table)
        return [tuple(r)[4:] for r in live.read_stale_alerts(spark, table, cards).orderBy("alert_at").collect()]

    assert page(at(1), at(8)) == [(at(8), at(1), None)]                       # already old when it came
    assert page(at(9), at(9, 5)) == [(at(8), at(1), at(9, 5)), (at(14), at(9), None)]
    assert page(at(10), at(20))[-1] == (at(14), at(9), None)                  # too old itself to end the silence
    assert page(at(14), at(14)) == [(at(8), at(1), at(9, 5)), (at(19), at(14), None)]    # came in time, delivered late
    assert page(at(38), at(41)) == [(at(8), at(1), at(9, 5)), (at(19), at(14), None)]    # cleared after betting closed
