"""Maintained tables: merges, refreshes and loaders with their side outputs."""

from __future__ import annotations

import datetime as dt
import random
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wakeline.plans import facts, loading, payouts, racers, reports
from wakeline.plans.base import RaceData
from wakeline.sources import SCHEMAS, upsert

from conftest import assert_same_rows


def _table(spark, path, columns):
    return spark.read.parquet(path).select(*columns).toPandas()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_merge_is_order_free_and_idempotent(spark, request, which):
    root = request.getfixturevalue(which)
    raw = RaceData(spark, root).raw("race_reports")
    batches = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    path = tempfile.mkdtemp(prefix="reports-") + "/table"
    for i in (2, 0, 1, 0):
        reports.merge_report_batch(spark, batches[i], path)
    got = _table(spark, path, reports.REPORT_COLUMNS)
    want = reports.merge_race_reports(spark, root).toPandas()
    assert_same_rows(got, want)


def test_lower_revision_never_replaces_higher(spark):
    cols = [f.name for f in SCHEMAS["race_reports"].fields]
    # Made-up report revisions of one race.
    base = dict(race_date=dt.date(2024, 5, 1), venue_id=3, race_no=7, status="final",
                technique="逃げ", weather="晴", wind_dir=3, wind_mps=2, wave_cm=2,
                air_temp_c=20.0, water_temp_c=19.0, refund_lanes=[3, 1, 3], note="  ")
    rev2 = dict(base, revision=2, status="void", published_at=dt.datetime(2024, 5, 2, 9))
    rev1 = dict(base, revision=1, published_at=dt.datetime(2024, 5, 1, 12))
    df2 = spark.createDataFrame([tuple(rev2[c] for c in cols)], SCHEMAS["race_reports"])
    df1 = spark.createDataFrame([tuple(rev1[c] for c in cols)], SCHEMAS["race_reports"])
    path = tempfile.mkdtemp(prefix="reports-") + "/table"
    reports.merge_report_batch(spark, df2, path)
    reports.merge_report_batch(spark, df1, path)
    row = spark.read.parquet(path).collect()[0]
    assert row["revision"] == 2 and row["status"] == "void"
    assert row["refund_lanes"] == [1, 3]
    assert row["note"] is None


def test_daily_refresh_replaces_only_its_date(spark, sf001):
    dates = [r[0] for r in RaceData(spark, sf001).raw("race_results")
             .select("race_date").distinct().collect()]
    path = tempfile.mkdtemp(prefix="facts-") + "/table"
    order = dates + dates[:1]
    random.Random(5).shuffle(order)
    for d in order:
        got_day = facts.refresh_date(spark, sf001, d, path).toPandas()
        want_day = (facts.race_entry_facts(spark, sf001)
                    .filter(F.col("race_date") == F.lit(d)).toPandas())
        assert_same_rows(got_day, want_day)
    got = _table(spark, path, facts.FACT_COLUMNS)
    assert_same_rows(got, facts.race_entry_facts(spark, sf001).toPandas())


def test_racer_dimension_merge_matches_full_build(spark, sf001):
    terms = loading.reduce_racer_terms(RaceData(spark, sf001).raw("racer_terms"))
    early = terms.filter(F.col("term") <= "2019H2")
    late = terms.filter(F.col("term") > "2019H2")
    dim = racers.racer_versions(early)
    merged = racers.merge_racer_terms(dim, late).toPandas()
    full = racers.racer_history_scd(spark, sf001).toPandas()
    assert_same_rows(merged, full)
    # Closed versions from the first build are unchanged by the merge.
    closed = dim.filter(~F.col("is_current")).toPandas()
    keys = set(zip(merged["racer_id"], merged["version"], merged["valid_to"].astype(str)))
    for r in closed.itertuples():
        assert (r.racer_id, r.version, str(r.valid_to)) in keys


def test_card_loader_rejects_and_replacements(spark):
    schema = SCHEMAS["card_entries"]
    cols = [f.name for f in schema.fields]
    # Made-up programme lines: a replacement on lane 2 and two bad rows.
    def line(lane, racer, fetched, name="ヤマダ　タロウ ", cls="a1", race_no=1):
        return dict(race_date=dt.date(2024, 1, 5), venue_id=12, race_no=race_no, lane=lane,
                    racer_id=racer, racer_name=name, racer_class=cls, branch="東京", age=30,
                    weight_kg=52.0, f_count=0, l_count=0, avg_st=None, national_win_rate=6.1,
                    national_top_two_pct=40.0, local_win_rate=None, motor_no=11,
                    motor_top_two_pct=33.0, boat_no=21, boat_top_two_pct=30.0,
                    fetched_at=dt.datetime(2024, 1, 4, fetched))
    rows = [line(1, 4001, 8), line(2, 4002, 8), line(2, 4003, 9),
            line(7, 4004, 8), line(3, 4005, 8, race_no=None)]
    raw = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    clean, rejected = loading.clean_card_entries(raw)
    c = {r["lane"]: r for r in clean.collect()}
    assert sorted(c) == [1, 2]
    assert c[2]["racer_id"] == 4003 and c[2]["is_replacement"] is True
    assert c[1]["is_replacement"] is False
    assert c[1]["racer_name"] == "ヤマダ タロウ" and c[1]["racer_class"] == "A1"
    assert rejected.count() == 2


def test_result_loader_quarantines_conflicts_and_bad_codes(spark):
    schema = SCHEMAS["race_results"]
    d = dt.date(2024, 1, 5)
    # Made-up result rows: a conflicting lane 3 and an unknown finish code.
    rows = [(d, 1, 1, "01", 1, 4001, 1, ".12", "1'49\"8"),
            (d, 1, 1, "01", 1, 4001, 1, ".12", "1'49\"8"),
            (d, 1, 1, "F", 2, 4002, 2, "F.03", None),
            (d, 1, 1, "03", 3, 4003, 3, "0.20", "1'52\"1"),
            (d, 1, 1, "04", 3, 4003, 3, "0.20", "1'53\"0"),
            (d, 1, 1, "X9", 4, 4004, 4, "0.20", None)]
    clean, quarantine = loading.clean_race_results(spark.createDataFrame(rows, schema))
    c = {r["lane"]: r for r in clean.collect()}
    assert sorted(c) == [1, 2]
    assert c[1]["race_seconds"] == pytest.approx(109.8) and c[1]["points"] == 10
    assert c[1]["start_seconds"] == pytest.approx(0.12)
    assert c[2]["status"] == "flying" and c[2]["start_seconds"] == pytest.approx(-0.03)
    assert quarantine.count() == 3


def test_payout_loader_validates_notation(spark):
    schema = SCHEMAS["payouts"]
    d = dt.date(2024, 1, 5)
    # Made-up payouts: valid rows, a bad notation and an unknown pool.
    rows = [(d, 1, 1, " Trifecta ", "3-1-5", 12340, 20),
            (d, 1, 1, "trio", "1=3=5", 2340, 5),
            (d, 1, 1, "trio", "3=1=5", 2340, 5),
            (d, 1, 1, "exacta", "3-3", 500, 1),
            (d, 1, 1, "jackpot", "1", 100, 1),
            (d, 1, 1, "win", "3", 150, 1),
            (d, 1, 1, "win", "3", 160, 2)]
    clean, quarantine = payouts.clean_payouts(spark.createDataFrame(rows, schema))
    got = {(r["bet_type"], r["combination"]): r for r in clean.collect()}
    assert set(got) == {("trifecta", "3-1-5"), ("trio", "1=3=5"), ("win", "3")}
    assert got[("trifecta", "3-1-5")]["lanes"] == [3, 1, 5]
    assert got[("win", "3")]["payout_yen"] == 160
    assert quarantine.count() == 3


def test_payouts_with_malformed_lanes_are_quarantined(spark, odd):
    """Combinations made up for the test: a letter, nothing and a lone separator."""
    raw = spark.read.parquet(f"{odd}/payouts.parquet").filter("bet_type = 'win'").limit(1)
    bad = raw.crossJoin(spark.createDataFrame([("x",), ("",), ("-",)], "c string"))
    clean, quarantine = payouts.clean_payouts(bad.withColumn("combination", F.col("c")).drop("c"))
    assert (clean.count(), quarantine.count()) == (0, 3)


def test_refresh_replaces_a_date_that_lost_its_rows(spark, odd, tmp_path):
    day = facts.latest_race_date(spark, odd)
    table, empty = str(tmp_path / "facts"), tmp_path / "empty"
    assert facts.refresh_date(spark, odd, "1999-01-01", table).count() == 0
    assert facts.refresh_date(spark, odd, day, table).count() > 0
    empty.mkdir()
    for feed in Path(odd).iterdir():
        if feed.name != "race_results.parquet":
            (empty / feed.name).symlink_to(feed)
    spark.read.parquet(f"{odd}/race_results.parquet").filter("false").write.parquet(
        str(empty / "race_results.parquet"))
    assert facts.refresh_date(spark, str(empty), day, table).count() == 0


@pytest.mark.parametrize("job,name", [
    (loading.load_race_cards, "race_cards"), (loading.load_card_entries, "card_entries"),
    (loading.load_exhibitions, "exhibitions"), (loading.load_race_results, "race_results"),
    (loading.load_racer_terms, "racer_terms"), (payouts.load_payouts, "payouts")])
def test_loads_write_their_tables_and_can_be_repeated(spark, odd, tmp_path, job, name):
    first = job(spark, odd, str(tmp_path)).toPandas()
    again = job(spark, odd, str(tmp_path))
    assert len(first) > 0
    assert_same_rows(again.toPandas(), first)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}").select(*again.columns).toPandas(), first)
    if name != "exhibitions":
        assert (tmp_path / f"{name}_rejected" / "_SUCCESS").exists()


def test_fact_table_is_written(spark, odd, tmp_path):
    facts_table = facts.race_entry_facts(spark, odd, str(tmp_path / "facts"))
    assert facts_table.columns == facts.FACT_COLUMNS
    assert facts_table.count() == spark.read.parquet(str(tmp_path / "facts")).count() > 0


def test_racer_dimension_continues_from_the_stored_one(spark, sf001, tmp_path):
    terms = spark.read.parquet(f"{sf001}/racer_terms.parquet")
    terms.filter("trim(term) <= '2019H2'").write.parquet(f"{tmp_path}/early/racer_terms.parquet")
    folder = str(tmp_path / "dimension")
    racers.racer_history_scd(spark, f"{tmp_path}/early", folder)
    for _ in range(2):
        got = racers.racer_history_scd(spark, sf001, folder)
        assert_same_rows(got.toPandas(), racers.racer_history_scd(spark, sf001).toPandas())


def test_interrupted_upsert_is_finished_by_the_next(spark, odd, tmp_path, monkeypatch):
    """A run that stops after deleting the partitions it was about to replace loses nothing."""
    table = str(tmp_path / "reports")
    raw = RaceData(spark, odd).raw("race_reports")
    halves = raw.randomSplit([1.0, 1.0], seed=1)
    reports.merge_report_batch(spark, halves[0], table)

    def stop(df, path, partition_col):
        for partition in Path(path).glob("race_date=*"):
            shutil.move(partition, tmp_path / f"gone-{partition.name}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "write_partitioned", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            reports.merge_report_batch(spark, halves[1], table)
    got = reports.merge_report_batch(spark, halves[1].limit(1), table)
    assert_same_rows(got.toPandas(), reports.merge_race_reports(spark, odd).toPandas())
