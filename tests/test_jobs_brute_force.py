"""Jobs checked row by row against plain-Python versions of their rules."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from wakeline.plans import loading, models, payouts, quality, racers

from conftest import assert_same_rows, duck
from test_checks import canon

VALID_TERM = re.compile(r"^[0-9]{4}H[12]$")


def _reduced_terms(root):
    t = duck(root, "select distinct * from racer_terms")
    t["term"] = t["term"].str.strip(" ")
    t = t[t["term"].map(lambda x: bool(VALID_TERM.match(x)) if isinstance(x, str) else False)]
    t = t.sort_values(["published_on", "win_rate"], ascending=False, na_position="last")
    return t


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_handbook_loader(spark, request, which):
    root = request.getfixturevalue(which)
    got = loading.load_racer_terms(spark, root).toPandas()
    t = _reduced_terms(root)
    keys = got[["racer_id", "term"]].drop_duplicates()
    assert len(keys) == len(got) == len(t[["racer_id", "term"]].drop_duplicates())
    groups = {k: g for k, g in t.groupby(["racer_id", "term"])}
    for r in got.itertuples():
        g = groups[(r.racer_id, r.term)]
        top = g[g["published_on"] == g["published_on"].max()]
        top = top[(top["win_rate"] == top["win_rate"].max()) | top["win_rate"].isna().all()]
        # Rows tied on publication date and win rate may be kept in any order.
        assert pd.Timestamp(r.published_on) == pd.Timestamp(top["published_on"].iloc[0])
        assert r.racer_name in {canon(x) for x in top["racer_name"]}
        year, half = int(r.term[:4]), r.term[5]
        assert (r.term_start.year, r.term_start.month, r.term_start.day) == \
            (year, 1 if half == "1" else 7, 1)
        assert (r.term_end.month, r.term_end.day) == ((6, 30) if half == "1" else (12, 31))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_card_loader_on_feed(spark, request, which):
    root = request.getfixturevalue(which)
    raw = duck(root, "select * from card_entries")
    raw = raw[raw[["race_date", "venue_id", "race_no", "lane"]].notna().all(axis=1)
              & raw["lane"].between(1, 6)]
    got = loading.load_card_entries(spark, root).toPandas()
    key = ["race_date", "venue_id", "race_no", "lane"]
    assert len(got) == len(raw[key].drop_duplicates())
    by_key = {k: g for k, g in raw.groupby(key)}
    for r in got.itertuples():
        g = by_key[(pd.Timestamp(r.race_date), r.venue_id, r.race_no, r.lane)] \
            if (pd.Timestamp(r.race_date), r.venue_id, r.race_no, r.lane) in by_key \
            else by_key[(r.race_date, r.venue_id, r.race_no, r.lane)]
        latest = g["fetched_at"].max()
        top = g[g["fetched_at"] == latest]
        assert r.racer_id == top["racer_id"].max()
        earlier = g[g["fetched_at"] < latest]
        assert r.is_replacement == bool((earlier["racer_id"] != r.racer_id).any())
        assert r.racer_class == top[top["racer_id"] == r.racer_id]["racer_class"].iloc[0].strip(" ").upper() \
            or len(top) > 1
        assert r.racer_name in {canon(x) for x in top["racer_name"]}


NOTATION = {"win": r"[1-6]", "place": r"[1-6]", "exacta": r"[1-6]-[1-6]",
            "quinella": r"[1-6]=[1-6]", "wide": r"[1-6]=[1-6]",
            "trifecta": r"[1-6]-[1-6]-[1-6]", "trio": r"[1-6]=[1-6]=[1-6]"}


def _valid(bt, combo):
    if bt not in NOTATION or not re.fullmatch(NOTATION[bt], combo):
        return False
    lanes = [int(x) for x in re.split("[-=]", combo)]
    if len(set(lanes)) != len(lanes):
        return False
    return "=" not in combo or lanes == sorted(lanes)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_payout_loader_on_feed(spark, request, which):
    root = request.getfixturevalue(which)
    p = duck(root, "select distinct * from payouts")
    p["bet_type"] = p["bet_type"].str.strip(" ").str.lower()
    p["combination"] = p["combination"].str.strip(" ")
    p = p[[_valid(b, c) for b, c in zip(p["bet_type"], p["combination"])]]
    want = (p.sort_values(["payout_yen", "popularity"], ascending=False)
             .drop_duplicates(["race_date", "venue_id", "race_no", "bet_type", "combination"]))
    want = want.assign(lanes=[[int(x) for x in re.split("[-=]", c)] for c in want["combination"]],
                       return_ratio=want["payout_yen"] / 100.0)
    got = payouts.load_payouts(spark, root).toPandas()
    assert_same_rows(got, want[list(got.columns)])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_winner_reconciliation_on_feed(spark, request, which):
    root = request.getfixturevalue(which)
    rep = duck(root, """select race_date, venue_id, race_no from (
                          select *, row_number() over (partition by race_date, venue_id, race_no
                            order by revision desc, published_at desc) rn from race_reports)
                        where rn = 1 and status = 'final'""")
    res = duck(root, "select distinct * from race_results")
    pay = duck(root, """select distinct race_date, venue_id, race_no, lower(trim(bet_type)) bt,
                               trim(combination) c from (select distinct * from payouts)""")
    rows = []
    for race in rep.itertuples(index=False):
        k = tuple(race)
        r = res[(res["race_date"] == k[0]) & (res["venue_id"] == k[1]) & (res["race_no"] == k[2])]
        placed = [(int(f.strip(" ")), lane) for f, lane in zip(r["finish"], r["lane"])
                  if f.strip(" ") in {"01", "02", "03", "04", "05", "06"}]
        ps = sorted(p for p, _ in placed)
        lanes_at = {}
        for p, lane in placed:
            lanes_at.setdefault(p, []).append(str(lane))
        exp = {"win": set(), "exacta": set(), "trifecta": set()}
        if len(ps) >= 1:
            exp["win"] = set(lanes_at[ps[0]])
        if len(ps) >= 2:
            exp["exacta"] = {f"{a}-{b}" for a in lanes_at[ps[0]] for b in lanes_at[ps[1]] if a != b}
        if len(ps) >= 3:
            exp["trifecta"] = {f"{a}-{b}-{c}" for a in lanes_at[ps[0]] for b in lanes_at[ps[1]]
                               for c in lanes_at[ps[2]] if len({a, b, c}) == 3}
        pr = pay[(pay["race_date"] == k[0]) & (pay["venue_id"] == k[1]) & (pay["race_no"] == k[2])]
        for bt in ("win", "exacta", "trifecta"):
            pub = set(pr[pr["bt"] == bt]["c"])
            if pub != exp[bt]:
                rows.append(k + (bt, sorted(exp[bt]), sorted(pub)))
    want = pd.DataFrame(rows, columns=["race_date", "venue_id", "race_no", "bet_type", "expected",
                                       "published"])
    got = quality.payout_result_reconcile(spark, root).toPandas()
    assert_same_rows(got, want)


def test_racer_history_versions(spark, sf001):
    t = _reduced_terms(sf001).drop_duplicates(["racer_id", "term"])
    t["racer_name"] = t["racer_name"].map(canon)
    rows = []
    for rid, g in t.sort_values("term").groupby("racer_id"):
        prev, versions = None, []
        for r in g.itertuples():
            attrs = (r.racer_name, r.branch, r.racer_class)
            if attrs != prev:
                year, half = int(r.term[:4]), r.term[5]
                versions.append([attrs, pd.Timestamp(year, 1 if half == "1" else 7, 1)])
                prev = attrs
        for i, (attrs, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            rows.append((rid, i + 1, *attrs, start, end, end is None))
    want = pd.DataFrame(rows, columns=["racer_id", "version", "racer_name", "branch",
                                       "racer_class", "valid_from", "valid_to", "is_current"])
    got = racers.racer_history_scd(spark, sf001).toPandas()
    assert_same_rows(got, want)


def test_style_clusters_cover_every_racer(spark, sf001):
    got = models.racer_style_clusters(spark, sf001).toPandas()
    starters = duck(sf001, """select count(distinct racer_id) n from (select distinct * from race_results)
                             where trim(finish) not in ('K0','K1')""")["n"][0]
    assert len(got) == starters == got["racer_id"].nunique()
    assert set(got["style"]) <= set(range(4))
    shares = got[[c for c in got.columns if c.endswith("_share")]]
    assert ((shares >= 0) & (shares <= 1)).all().all()


def test_value_bets_follow_the_staking_rule(spark, sf01):
    got = models.value_bet_selection(spark, sf01, min_edge=0.0).toPandas()
    assert len(got) > 0 and (got["return_yen"] >= 0).all()
    assert np.allclose(got["expected_value"], got["win_prob"] * got["odds"]) and (got["expected_value"] > 1).all()
    several = 0
    for _, race in got.groupby(["race_date", "venue_id", "race_no"]):
        # Bets too small for a ticket are not listed but take part in the staking, so only full races are compared.
        left = (1 - race["win_prob"].sum()) / (1 - (1 / race["odds"]).sum())
        want = np.floor((race["win_prob"] - left / race["odds"]) * 0.5 * 10_000 / 100) * 100
        several += len(race) > 1 and np.array_equal(race["stake_yen"], want)
    assert several > 10


def test_results_of_held_out_races_never_change_the_bets(spark, sf01, tmp_path):
    """The feeds with made-up results for later races: absent boats and other winners."""
    from pathlib import Path

    from pyspark.sql import functions as F

    from wakeline.plans.base import RaceData

    for feed in Path(sf01).glob("*.parquet"):
        if feed.stem != "race_results":
            (tmp_path / feed.name).symlink_to(feed)
    d = RaceData(spark, sf01)
    later = F.col("race_date") >= F.lit(models.test_cutoff(d))
    codes = F.array(*[F.lit(c) for c in ("K0", "K1", "01", "02", "F", "S1")])
    changed = d.raw("race_results").withColumn("finish", F.when(later, F.get(codes, F.pmod(F.hash("racer_id"), F.lit(6))))
                                               .otherwise(F.col("finish")))
    changed.write.parquet(str(tmp_path / "race_results.parquet"))
    before, after = (models.value_bet_selection(spark, root).drop("return_yen").toPandas().sort_values(
        ["race_date", "venue_id", "race_no", "lane"]).reset_index(drop=True) for root in (sf01, str(tmp_path)))
    pd.testing.assert_frame_equal(before, after, rtol=1e-6)


def test_motor_effect_finds_a_planted_motor(spark):
    import datetime as dt
    import random
    import tempfile

    from wakeline.sources import SCHEMAS

    # Made-up meeting: twelve equal racers rotate over random lanes and
    # motors, and whoever draws motor 7 always wins.
    rng = random.Random(11)
    root = tempfile.mkdtemp(prefix="motors-")
    card_cols = [f.name for f in SCHEMAS["card_entries"].fields]
    cards, results = [], []
    for day in range(10):
        d = dt.date(2022, 5, 1) + dt.timedelta(days=day)
        for race_no in range(1, 13):
            boats = rng.sample(range(1, 13), 6)
            motors = rng.sample(range(1, 13), 6)
            order = list(range(6))
            rng.shuffle(order)
            if 7 in motors:
                winner = motors.index(7)
                order.remove(winner)
                order.insert(0, winner)
            for lane in range(1, 7):
                racer = 5000 + boats[lane - 1]
                values = dict(race_date=d, venue_id=9, race_no=race_no, lane=lane, racer_id=racer,
                              racer_name="テスト", racer_class="B1", branch="東京", age=30,
                              weight_kg=52.0, f_count=0, l_count=0, national_win_rate=5.0,
                              national_top_two_pct=30.0, motor_no=motors[lane - 1],
                              motor_top_two_pct=30.0, boat_no=lane, boat_top_two_pct=30.0,
                              fetched_at=dt.datetime(2022, 4, 30, 20))
                cards.append(tuple(values.get(c) for c in card_cols))
            for place, idx in enumerate(order, start=1):
                results.append((d, 9, race_no, f"{place:02d}", idx + 1, 5000 + boats[idx],
                                idx + 1, "0.15", "1'50\"0"))
    spark.createDataFrame(cards, SCHEMAS["card_entries"]).write.parquet(f"{root}/card_entries.parquet")
    spark.createDataFrame(results, SCHEMAS["race_results"]).write.parquet(
        f"{root}/race_results.parquet")
    terms = [(5000 + i, "2022H1", "テスト", "東京", "B1", "M", dt.date(1990, 1, 1), 52.0, 5.0,
              30.0, 100, dt.date(2021, 12, 1)) for i in range(1, 13)]
    spark.createDataFrame(terms, SCHEMAS["racer_terms"]).write.parquet(f"{root}/racer_terms.parquet")
    got = models.motor_effect_estimates(spark, root).toPandas()
    top = got.sort_values("motor_effect", ascending=False).iloc[0]
    assert top["motor_no"] == 7 and top["motor_rank"] == 1
