"""Ratings checked against direct computations over the same results."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from wakeline.operators import iterative
from wakeline.plans import ratings
from wakeline.session import materialize

from conftest import assert_same_rows, duck

PARTICIPANTS_SQL = """
select distinct race_date, venue_id, race_no, lane, racer_id,
       case when trim(finish) in ('01','02','03','04','05','06') then trim(finish)::int end place
from (select distinct * from race_results)
where trim(finish) not in ('K0','K1')
"""


def participants(root):
    parts = duck(root, PARTICIPANTS_SQL)
    parts["place"] = parts["place"].astype("float64")
    return parts


def brute_force_elo(parts):
    rating, races, peak, last = {}, {}, {}, {}
    ordered = parts.sort_values(["race_date", "race_no", "venue_id"], kind="mergesort")
    for _, race in ordered.groupby(["race_date", "race_no", "venue_id"], sort=True):
        ids = list(race["racer_id"])
        places = [None if (p is None or (isinstance(p, float) and math.isnan(p))) else p
                  for p in race["place"]]
        before = {r: rating.get(r, 1500.0) for r in ids}
        n = len(ids)
        after = dict(before)
        if n >= 2:
            for a, pa in zip(ids, places):
                total = 0.0
                for b, pb in zip(ids, places):
                    if a == b:
                        continue
                    if pa is not None and (pb is None or pa < pb):
                        s = 1.0
                    elif pb is not None and (pa is None or pb < pa):
                        s = 0.0
                    else:
                        s = 0.5
                    e = 1.0 / (1.0 + 10 ** ((before[b] - before[a]) / 400.0))
                    total += s - e
                after[a] = before[a] + 32.0 / (n - 1) * total
        for r in ids:
            rating[r] = after[r]
            races[r] = races.get(r, 0) + 1
            peak[r] = max(peak.get(r, -math.inf), after[r])
            last[r] = race["race_date"].iloc[0]
    return rating, races, peak, last


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_elo_matches_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    parts = participants(root)
    rating, races, peak, _ = brute_force_elo(parts)
    got = ratings.racer_elo_ratings(spark, root).toPandas()
    assert len(got) == len(rating)
    for row in got.itertuples():
        assert math.isclose(row.rating, rating[row.racer_id], abs_tol=1e-9)
        assert math.isclose(row.peak, peak[row.racer_id], abs_tol=1e-9)
        assert row.races == races[row.racer_id]


def test_elo_runs_several_dates_in_one_round(spark, tmp_path, monkeypatch):
    """Made-up races on 12 dates: few rounds, and the same ledger as one date at a time."""
    rows = [(dt.date(2024, 1, 1 + day), 1 + race % 2, race, 10 * (race % 2) + (boat * (day + 1)) % 7, float(boat) if boat < 5 else None)
            for day in range(12) for race in range(1, 5) for boat in range(1, 7)]
    boats = spark.createDataFrame(rows, "race_date date, venue_id int, race_no int, racer_id long, place double")
    together = iterative.extend_elo_ledger(boats, str(tmp_path / "together"), store_every=1)
    assert len(list((tmp_path / "together" / "ratings").glob("as_of=*"))) == 1
    monkeypatch.setattr(iterative, "STARTS_PER_ROUND", 1)
    single = iterative.extend_elo_ledger(boats, str(tmp_path / "single"), store_every=5)
    assert_same_rows(together.toPandas(), single.toPandas())


def test_elo_jobs_grow_slower_than_the_dates(spark, tmp_path, monkeypatch):
    """Made-up results of 60 dates with 120 races each: they are kept in few files and run in one round."""
    numbers = spark.range(60 * 120 * 6).selectExpr("id div 720 as day", "id div 6 % 120 as race", "id % 6 as boat")
    numbers.selectExpr("date_add(date'2024-01-01', int(day)) as race_date", "int(race div 12 + 1) as venue_id",
                       "int(race % 12 + 1) as race_no", "concat('0', (boat + race) % 6 + 1) as finish", "int(boat + 1) as lane",
                       "race div 12 * 50 + (race * 7 + boat + day) % 50 as racer_id", "int(boat + 1) as course",
                       "'0.12' as start_timing", "cast(null as string) as race_time").write.parquet(f"{tmp_path}/race_results.parquet")
    kept = []

    def noted(boats, folder, **settings):
        kept.extend(boats.inputFiles())
        return iterative.extend_elo_ledger(boats, folder, **settings)

    monkeypatch.setattr(ratings, "extend_elo_ledger", noted)
    folder = tmp_path / "elo"
    ledger = ratings.racer_elo_ledger(spark, str(tmp_path), str(folder))
    assert ledger.agg({"race_date": "max"}).first()[0] == dt.date(2024, 2, 29)
    assert ledger.filter("races > 0").count() == ledger.count() > 60 * 400
    assert 0 < len(kept) <= 8
    assert len(list((folder / "ratings").glob("as_of=*"))) == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pagerank_solves_the_linear_system(spark, request, which):
    root = request.getfixturevalue(which)
    parts = participants(root)
    nodes = sorted(parts["racer_id"].unique())
    index = {r: i for i, r in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, race in parts.groupby(["race_date", "venue_id", "race_no"]):
        recs = list(zip(race["racer_id"], race["place"]))
        for a, pa in recs:
            for b, pb in recs:
                if a != b and not math.isnan(pa) and (math.isnan(pb) or pa < pb):
                    w[index[b], index[a]] += 1.0
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for b in range(n):
        if out[b] > 0:
            m[:, b] = w[b, :] / out[b]
        else:
            m[:, b] = 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = ratings.racer_beat_pagerank(spark, root).toPandas()
    assert len(got) == n
    assert math.isclose(got["score"].sum(), 1.0, abs_tol=1e-9)
    for row in got.itertuples():
        assert math.isclose(row.score, r[index[row.racer_id]], rel_tol=1e-6, abs_tol=1e-10)
    expected_rank = {nodes[i]: 1 + int((r > r[i] + 1e-12).sum()) for i in range(n)}
    for row in got.itertuples():
        assert row.score_rank == expected_rank[row.racer_id]


def test_plackett_luce_orders_strengths_by_results(spark, sf001):
    got = ratings.plackett_luce_strengths(spark, sf001).toPandas()
    assert (got["strength"] > 0).all()
    # Geometric mean normalised to one.
    assert math.isclose(float(np.exp(np.log(got["strength"]).mean())), 1.0, rel_tol=1e-6)
    # Racers who won more choices at equal exposure are stronger on average.
    winners = got[got["stage_wins"] > 0]["strength"].mean()
    others = got[got["stage_wins"] == 0]["strength"].mean()
    assert winners > others


def test_strengths_are_updated_in_many_tasks(spark, monkeypatch):
    """Made-up races: the few partitions of the strengths don't make few tasks do the joins before them."""
    rows = [(dt.date(2024, 1, 1), 1, race, boat, (race * boat) % 11, boat) for race in range(1, 5) for boat in range(1, 7)]
    boats = spark.createDataFrame(rows, "race_date date, venue_id int, race_no int, lane int, racer_id long, place int")
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(ratings, "participants", lambda d: boats)
    monkeypatch.setattr(ratings, "materialize", noted)
    assert ratings.plackett_luce_strengths(spark, "").count() == len({r[4] for r in rows})
    assert len(plans) > 3 and not any(", false\n" in p.replace("\r", "") and "Repartition " in p for p in plans)


def test_plackett_luce_is_the_posterior_maximum(spark, odd):
    """At the maximum, every racer's slope is zero: wins + shape - 1 = gamma * (exposure + rate)."""
    shape, rate = 2.0, 1.0
    got = ratings.plackett_luce_strengths(spark, odd).toPandas().set_index("racer_id")
    gamma = got["strength"] * (shape - 1) / rate / got["strength"].mean()
    exposure = dict.fromkeys(gamma.index, 0.0)
    for _, race in participants(odd).groupby(["race_date", "venue_id", "race_no"]):
        race = race.assign(_p=race["place"].fillna(np.inf)).sort_values(["_p", "lane", "racer_id"])
        ids, places = list(race["racer_id"]), list(race["place"])
        for k in range(len(ids) - 1):
            if not math.isnan(places[k]):
                for r in ids[k:]:
                    exposure[r] += 1 / gamma[ids[k:]].sum()
    for racer, row in got.iterrows():
        slope = row["stage_wins"] + shape - 1 - gamma[racer] * (exposure[racer] + rate)
        assert abs(slope) < 1e-3


def test_elo_ledger_grows_with_new_dates(spark, odd, tmp_path):
    """Results added in portions give the ledger of one full run; a repeated run changes nothing."""
    parts = participants(odd)
    dates = sorted(parts["race_date"].unique())
    assert len(dates) > 1
    results = spark.read.parquet(f"{odd}/race_results.parquet")
    folder = str(tmp_path / "elo")
    for portion in (dates[:1], dates, dates):
        root = str(tmp_path / f"data-{len(list(tmp_path.iterdir()))}")
        results.filter(results.race_date.isin([d.date() for d in portion])).write.parquet(f"{root}/race_results.parquet")
        ledger = ratings.racer_elo_ledger(spark, root, folder).toPandas()
    want = {}
    before = {}
    for day in dates:
        rating, races, _, last = brute_force_elo(parts[parts["race_date"] <= day])
        want |= {(r, day.date()): (before.get(r, 1500.0), rating[r], races[r]) for r in rating if last[r] == day}
        before = rating
    got = {(r.racer_id, r.race_date): (r.rating_before, r.rating_after, r.races) for r in ledger.itertuples()}
    assert got.keys() == want.keys() and len(got) == len(ledger)
    for key in want:
        assert got[key] == pytest.approx(want[key], abs=1e-9)


def test_elo_ledger_without_results(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/race_results.parquet").limit(0).write.parquet(f"{tmp_path}/race_results.parquet")
    assert ratings.racer_elo_ledger(spark, str(tmp_path)).count() == 0
