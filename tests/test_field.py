"""Jobs over the whole field of racers, and the operators behind them."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wakeline.operators import dominance, graphs, segments
from wakeline.operators.sketch_tables import add_days
from wakeline.plans import field, form, network, parts, shifts
from wakeline.plans.base import RaceData

from conftest import duck

STARTS = "select distinct race_date, venue_id, race_no, racer_id from race_results where trim(finish) not in ('K0', 'K1')"


def test_range_counts_come_from_stored_days(spark, sf01, tmp_path):
    table = str(tmp_path / "days")
    got = field.active_racers_by_range(spark, sf01, table).toPandas()
    rows = duck(sf01, "select distinct date_trunc('month', race_date)::date as month, racer_id from race_results")
    active = rows.groupby("month")["racer_id"].agg(set)
    got = got.set_index([pd.to_datetime(got["from_month"]), pd.to_datetime(got["to_month"])])["racers_est"]
    pairs = [(a, b) for a in active.index for b in active.index if a <= b]
    assert len(got) == len(pairs)
    for a, b in pairs:
        exact = len(set().union(*active[a:b]))
        assert abs(got[a, b] - exact) <= max(1, 0.02 * exact)
    # A new date is added; stored ones are neither read nor changed.
    before = {r["race_date"]: bytes(r["sketch"]) for r in spark.read.parquet(table).collect()}
    old = min(before)
    more = spark.createDataFrame([(old, 1), (old.replace(year=1999), 7)], "race_date date, racer_id long")
    add_days(spark, table, more, "race_date", "racer_id")
    after = {r["race_date"]: bytes(r["sketch"]) for r in spark.read.parquet(table).collect()}
    assert len(after) == len(before) + 1 and before.items() <= after.items()


def test_undominated_rows_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, rng.randint(0, 9), rng.randint(0, 9), rng.choice([None, *range(20)])) for i in range(600)]
    got = dominance.undominated(spark.createDataFrame(rows, "id int, a int, b int, c int").repartition(5), ["a", "b"], ["c"])
    full = [(i, a, b, -c) for i, a, b, c in rows if c is not None]
    want = {p[0] for p in full if not any(all(x >= y for x, y in zip(q[1:], p[1:])) and q[1:] != p[1:] for q in full)}
    assert {r["id"] for r in got.collect()} == want


def test_circles_match_brute_force(spark):
    rng = random.Random(4)
    lead = {(x, y): rng.randint(-3, 3) for x, y in itertools.combinations(range(25), 2)}
    rows = [(x, y, n) for (x, y), n in lead.items() if n]
    got = {tuple(r) for r in graphs.cycles_of_three(spark.createDataFrame(rows, "x long, y long, lead long")).collect()}
    lead |= {(y, x): -n for (x, y), n in lead.items()}
    assert got == {(a, b, c, lead[a, b], lead[b, c], lead[c, a]) for a, b, c in itertools.permutations(range(25), 3)
                   if a < b and a < c and min(lead[a, b], lead[b, c], lead[c, a]) > 0}


def test_planted_communities_are_found(spark):
    """Made-up groups of 12 who mostly meet each other; two of the groups never meet the others."""
    rng = random.Random(7)
    met = Counter()
    for _ in range(3000):
        group = rng.randrange(4)
        a = 12 * group + rng.randrange(12)
        other = group if rng.random() < 0.9 else group ^ 1
        b = 12 * other + rng.randrange(12)
        if a != b:
            met[min(a, b), max(a, b)] += 1
    rows = [(a, b, n) for (a, b), n in met.items()]
    edges = spark.createDataFrame(rows + [(b, a, n) for a, b, n in rows], "a long, b long, weight long")
    nodes = spark.range(49).withColumnRenamed("id", "node")        # the last one meets nobody
    linked = {r["node"]: r["component"] for r in graphs.components(edges, nodes).collect()}
    assert linked == {i: 48 if i == 48 else i // 24 * 24 for i in range(49)}
    found = graphs.communities(edges, nodes.withColumn("community", F.col("node")))
    assert {r["node"]: r["community"] for r in found.collect()} == {i: i // 12 * 12 for i in range(49)}


def test_no_single_move_improves_the_communities(spark, sf01):
    got = network.racer_communities(spark, sf01).toPandas()
    starts = duck(sf01, STARTS)
    ids = {r: i for i, r in enumerate(sorted(starts["racer_id"].unique()))}
    met = np.zeros((len(ids), len(ids)))
    for _, race in starts.groupby(["race_date", "venue_id", "race_no"]):
        at = [ids[r] for r in race["racer_id"]]
        met[np.ix_(at, at)] += 1
    np.fill_diagonal(met, 0)
    k, total = met.sum(axis=1), met.sum()
    tie = met / total - np.outer(k, k) / total ** 2

    def quality(group: np.ndarray) -> float:
        return tie[group[:, None] == group].sum()

    assert len(got) == len(ids) and (got.groupby("community")["racer_id"].agg("min").index
                                     == got.groupby("community")["racer_id"].min()).all()
    assert (got.groupby("community")["racer_id"].transform("size") == got["members"]).all()
    group = got.set_index("racer_id")["community"].loc[list(ids)].to_numpy()
    by_venue = starts.groupby(["racer_id", "venue_id"]).size().reset_index(name="n").sort_values(
        ["n", "venue_id"], ascending=[False, True]).groupby("racer_id")["venue_id"].first()
    assert quality(group) >= quality(by_venue.loc[list(ids)].to_numpy()) - 1e-12
    to_group = np.stack([tie[:, group == g].sum(axis=1) for g in np.unique(group)] + [np.zeros(len(ids))], axis=1)
    own = np.searchsorted(np.unique(group), group)
    alone = np.diag(tie)
    to_group[np.arange(len(ids)), own] -= alone
    assert (2 * (to_group.max(axis=1) - to_group[np.arange(len(ids)), own]) <= 1e-5).all()


def test_part_sets_match_brute_force(spark, sf01):
    d = RaceData(spark, sf01)
    rows = form.replaced_parts(d.raw("exhibitions")).join(form.programmed_boats(d), ["race_date", "venue_id", "race_no", "lane"])
    jobs: dict = {}
    for r in rows.collect():
        jobs.setdefault((r["venue_id"], r["motor_no"], r["race_date"]), set()).update(r["parts"])
    jobs = [j for j in jobs.values() if j]
    held = Counter(c for j in jobs for n in range(1, len(j) + 1) for c in itertools.combinations(sorted(j), n))
    want = {c: n for c, n in held.items() if len(c) > 1 and n * 1000 >= 20 * len(jobs)}
    got = {tuple(r["parts"]): r for r in parts.parts_replaced_together(spark, sf01, per_mille=20).collect()}
    assert want and {c: r["jobs"] for c, r in got.items()} == want
    for c, r in got.items():
        assert r["share"] == pytest.approx(r["jobs"] / len(jobs))
        assert r["lift"] == pytest.approx(r["share"] / math.prod(held[p,] / len(jobs) for p in c))


def test_stretches_have_the_smallest_cost():
    rng = np.random.default_rng(3)
    n = np.array([1, 2, 7, 9, 9, 5])
    values = rng.choice([0.0, 0.1, 0.5, 1.0], (len(n), 9))
    values[4] = 0.7
    opens = segments.steady_stretches(values, n, 0.1)
    for row, length, found in zip(values, n, opens):
        def cost(cuts) -> tuple[float, int]:
            ends = [0, *cuts, length]
            return round(sum(((p - p.mean()) ** 2).sum() for p in (row[a:b] for a, b in zip(ends, ends[1:])))
                         + 0.1 * len(cuts), 9), len(cuts)

        best = min(cost(c) for k in range(length) for c in itertools.combinations(range(1, length), k))
        assert found[0] and not found[length:].any() and cost(np.flatnonzero(found)[1:]) == best


def test_level_shifts_ignore_scale_and_flicker(spark, sf001):
    import datetime as dt

    def series(odds):
        return [(dt.datetime(2024, 1, 1, 12, i), float(x)) for i, x in enumerate(odds)]

    rows = [(1, series([5, 5.1, 4.9, 9, 9.1, 8.9, 9])), (2, series([50, 51, 49, 90, 91, 89, 90])), (3, series([7] * 9)),
            (4, series([3]))]
    got = shifts.level_shifts(spark.createDataFrame(rows, "id int, polls array<struct<taken_at: timestamp_ntz, odds: double>>"))
    found = {r["id"]: r for r in got.collect()}
    assert set(found) == {1, 2} and all(r["shift_at"].minute == 3 for r in found.values())
    assert found[2]["level_after"] == pytest.approx(10 * found[1]["level_after"]) and 8.9 < found[1]["level_after"] < 9.1
    keys = ["race_date", "venue_id", "race_no", "bet_type", "combination", "shift_at"]
    whole = shifts.odds_level_shifts(spark, sf001).toPandas()
    assert len(whole) and not whole.duplicated(keys).any() and (whole[["level_before", "level_after"]] > 0).all().all()


def test_forecast_beats_racer_and_venue_averages(spark, tmp_path):
    """Made-up racers of different skill who are better at some venues."""
    import datetime as dt

    from wakeline.sources import SCHEMAS

    rng = random.Random(5)
    skill = {r: rng.gauss(0, 1) for r in range(120)}
    home = {(r, v): rng.gauss(0, 0.5) for r in skill for v in range(1, 7)}
    rows = []
    for day in range(100):
        for race_no in range(1, 13):
            venue, boats = rng.randint(1, 6), rng.sample(range(120), 6)
            boats.sort(key=lambda r: -(skill[r] + home[r, venue] + rng.gauss(0, 2)))
            rows += [(dt.date(2022, 1, 1) + dt.timedelta(days=day), venue, race_no, f"{i:02d}", i, r, i, None, None)
                     for i, r in enumerate(boats, 1)]
    spark.createDataFrame(rows, SCHEMAS["race_results"]).write.parquet(str(tmp_path / "race_results.parquet"))
    got = field.racer_venue_forecast(spark, str(tmp_path)).toPandas()
    assert len(got) == 120 * 6 and got["expected_points"].between(0, 10).all()
    frame = pd.DataFrame([(r[0], r[1], r[5], (10, 8, 6, 4, 2, 1)[r[4] - 1]) for r in rows],
                         columns=["day", "venue_id", "racer_id", "points"])
    later = frame["day"] >= dt.date(2022, 1, 1) + dt.timedelta(days=80)
    test = frame[later].merge(got, on=["racer_id", "venue_id"])

    def error(guess) -> float:
        return ((test["points"] - guess) ** 2).mean()

    for key in ("racer_id", "venue_id"):
        assert error(test["expected_points"]) < error(test[key].map(frame[~later].groupby(key)["points"].mean()))
