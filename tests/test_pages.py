"""Odds rows delivered twice: only pages with a repeat are compared row by row."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from wakeline.plans import betting, quality, shifts
from wakeline.sources import SCHEMAS, tables
from wakeline.sources.pages import distinct_odds
from wakeline.streaming import jobs

from conftest import assert_same_rows, duck

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(6)]


def polls(day: dt.date, minute: int) -> list[tuple]:
    """Made-up odds of one race: a page of exactas and one of trifectas."""
    at = dt.datetime.combine(day, dt.time(12, minute))
    names = [f"{a}-{b}" for a in range(1, 7) for b in range(1, 7) if a != b]
    names += [f"{n}-{c}" for n in names for c in range(1, 7) if str(c) not in n]
    return [(day, 1, 1, "exacta" if len(n) == 3 else "trifecta", n, float(minute + i), None, at,
             at + dt.timedelta(seconds=len(n))) for i, n in enumerate(names)]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> str:
    """A feed in order of time, with one page twice, and odd rows that aren't repeats."""
    root = tmp_path_factory.mktemp("feed")
    rows = [r for day in DAYS for minute in (0, 5, 10) for r in polls(day, minute)]
    rows += polls(DAYS[-1], 10)[:30]
    day, at = DAYS[-1], dt.datetime(2024, 1, 6, 13)
    # The same combination with and without odds, and combinations in no usual notation.
    rows += [(day, 1, 1, "win", c, o, None, at, at) for c in ("1", "7", "x") for o in (None, 2.0, 3.0)]
    spark.createDataFrame(rows, SCHEMAS["odds_snaps"]).coalesce(1).write.parquet(str(root / "odds_snaps.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def carded(spark, tmp_path_factory) -> str:
    """Made-up odds of races with a card; some polls come again later with other odds, some rows lack a name."""
    root, late = tmp_path_factory.mktemp("carded"), dt.timedelta(minutes=1)
    rows = [r for day in DAYS for minute in range(5, 55, 5) for r in polls(day, minute)]
    rows += polls(DAYS[0], 10)[:30]
    rows += [(*r[:5], r[5] * factor, None, r[7], r[8] + late) for r in polls(DAYS[1], 5)[:40] for factor in (2, 3)]
    at = dt.datetime.combine(DAYS[2], dt.time(12))
    rows += [(DAYS[2], 1, 1, kind, name, odds, None, at + late * minute, at + late * (minute + again))
             for kind in (None, "win") for name in (None, "1", "7", "x") for minute in (0, 5, 5, 10)
             for again, odds in ((1, 2.0 + minute), (2, 9.0 * (1 + minute)), (2, None))]
    cards = [(day, 1, 1, "title", 1, "G1", "name", 1800, dt.datetime.combine(day, dt.time(12, 40)),
              dt.datetime.combine(day, dt.time(9))) for day in DAYS[:-1]]
    for name, values in (("odds_snaps", rows), ("race_cards", cards)):
        pq.write_table(spark.createDataFrame(values, SCHEMAS[name]).toArrow(), root / f"{name}.parquet")
    return str(root)


def table(spark, root):
    return spark.read.schema(SCHEMAS["odds_snaps"]).parquet(f"{root}/odds_snaps.parquet")


def rows_shuffled(df) -> int:
    """Rows that the plan of ``df`` sends through shuffles."""
    df.collect()
    total, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            written = node.metrics().get("shuffleRecordsWritten")
            total += written.get().value() if written.isDefined() else 0
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_distinct_odds_equals_distinct(spark, feed, odd):
    for root in (feed, odd):
        rows = table(spark, root)
        assert_same_rows(distinct_odds(rows).toPandas(), rows.distinct().toPandas())


def test_known_rows_are_left_out(spark, feed):
    rows = table(spark, feed)
    known = rows.filter("minute(taken_at) = 5 or odds = 2.0")
    assert_same_rows(distinct_odds(rows, known).toPandas(), rows.subtract(known).toPandas())


def test_ingest_writes_few_files(spark, feed, tmp_path):
    """Each date of a feed in order of time goes into few files, however many partitions a shuffle has."""
    jobs.ingest_odds_batch(spark, table(spark, feed), str(tmp_path / "table"))
    files = list(Path(tmp_path / "table").rglob("*.parquet"))
    assert len(files) <= len(DAYS) + 2
    assert spark.read.parquet(str(tmp_path / "table")).count() == table(spark, feed).distinct().count()


@pytest.mark.parametrize("most", [tables.OPEN_PARTITIONS, 2])
def test_dates_are_written_side_by_side(spark, feed, tmp_path, monkeypatch, most):
    """Without sorting by date first, and whole also where a task has more dates than it may write at once."""
    setting, parquet, used = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, {}

    def write(writer, path, *args, **options):
        used[path] = spark.conf.get(setting)
        parquet(writer, path, *args, **options)

    monkeypatch.setattr(tables, "OPEN_PARTITIONS", most)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    rows, path, usual = table(spark, feed), str(tmp_path / "table"), spark.conf.get(setting)
    mixed = rows.unionByName(rows.limit(9).withColumn("race_date", F.lit(None).cast("date")))
    jobs.ingest_odds_batch(spark, mixed.coalesce(1).sortWithinPartitions("combination", "taken_at"), path)
    assert used[path] == str(most) and spark.conf.get(setting) == usual
    assert_same_rows(spark.read.parquet(path).select(*rows.columns).toPandas(), mixed.distinct().toPandas())


def test_arrival_windows_keep_few_files(spark, feed, tmp_path):
    paths = jobs.StreamPaths(table=str(tmp_path / "table"), checkpoint="", seen=str(tmp_path / "seen"))
    for _ in range(2):
        jobs.count_windows_batch(spark, table(spark, feed), paths)
        assert len(list(Path(paths.seen).rglob("*.parquet"))) <= len(DAYS) + 2
        counts = jobs.read_windows(spark, paths.table).agg({"rows": "sum", "dropped": "sum"}).first()
        assert sum(counts) == table(spark, feed).distinct().count()


def test_odds_volume_moves_few_rows(spark, feed, odd):
    for name in ("race_cards", "poll_schedule"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.mode("overwrite").parquet(f"{feed}/{name}.parquet")
    pages = betting.venue_day_odds_volume(spark, feed)
    assert rows_shuffled(pages.filter("race_date >= '2024-01-01' and race_date <= '2024-01-06'")) < table(spark, feed).count() / 4
    assert pages.agg({"snapshots": "sum"}).first()[0] == table(spark, feed).distinct().count()


def test_profile_moves_few_rows(spark, feed):
    rows = table(spark, feed)
    profile = quality.profile_table(rows, "odds_snaps", quality.PROFILE_GROUPS["odds_snaps"], distinct_odds(rows))
    plain = quality.profile_table(rows, "odds_snaps")
    assert rows_shuffled(profile) < rows_shuffled(plain)
    assert_same_rows(profile.toPandas(), plain.toPandas())


def duck_feed(root: str, sql: str):
    return duck(root, sql.replace("odds_snaps", f"read_parquet('{root}/odds_snaps.parquet/*.parquet')"))


def test_arrival_windows_keep_packed_pages(spark, feed, tmp_path):
    paths = jobs.StreamPaths(table=str(tmp_path / "table"), checkpoint="", seen=str(tmp_path / "seen"))
    jobs.count_windows_batch(spark, table(spark, feed), paths)
    assert spark.read.parquet(paths.seen).count() < table(spark, feed).count() / 10


def test_alerts_keep_packed_pages(spark, feed, tmp_path):
    """A batch that comes again adds nothing to the polls that are kept."""
    alerts = str(tmp_path / "alerts")
    for _ in range(2):
        jobs.watch_odds_batch(spark, table(spark, feed), alerts)
        assert spark.read.parquet(f"{alerts}_polls").count() < table(spark, feed).count() / 10
        assert_same_rows(jobs.read_alerts(spark, alerts).toPandas(), duck_feed(feed, jobs.ODDS_CRASH_ALERTS_SQL))


def test_latest_odds_move_packed_pages(spark, feed):
    rows = table(spark, feed)
    latest = jobs._latest_state(rows)
    assert rows_shuffled(latest) < rows.count() / 10
    assert latest.count() == rows.select(*jobs.COMBO).distinct().count()


def test_level_shifts_move_packed_pages(spark, carded):
    """The shifts are those of series put together from single polls."""
    found, rows = shifts.odds_level_shifts(spark, carded), table(spark, carded)
    assert rows_shuffled(found) < rows.count() / 20
    order = Window.partitionBy(*jobs.COMBO, "taken_at").orderBy(F.desc("received_at"), F.desc("odds"))
    deadlines = spark.read.parquet(f"{carded}/race_cards.parquet").select(*jobs.RK, "deadline_at")
    polls = (rows.filter("odds > 0").join(deadlines, jobs.RK).filter("taken_at <= deadline_at")
                 .withColumn("place", F.row_number().over(order)).filter("place = 1"))
    series = polls.groupBy(*jobs.COMBO).agg(F.array_sort(F.collect_list(F.struct("taken_at", "odds"))).alias("polls"))
    expected = shifts.level_shifts(series).toPandas()
    assert len(expected) and expected["combination"].isna().any()
    assert_same_rows(found.toPandas(), expected)


def test_level_shifts_take_more_tasks_for_more_races(spark, carded, monkeypatch):
    monkeypatch.setattr(shifts, "CARDS_A_TASK", 2)
    plan = shifts.odds_level_shifts(spark, carded)._jdf.queryExecution().executedPlan().toString()
    assert spark.read.parquet(f"{carded}/race_cards.parquet").count() == 5 and ", 3), REPARTITION_BY_NUM" in plan
