"""Learned models checked on held-out later races."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from wakeline.plans import models

from conftest import duck

RESULTS_SQL = """
select distinct race_date, venue_id, race_no, lane, trim(finish) f
from (select distinct * from race_results) where trim(finish) not in ('K0','K1')
"""


def _split(root):
    res = duck(root, RESULTS_SQL)
    dates = sorted(res["race_date"].unique())
    k = math.ceil(0.2 * len(dates))
    cutoff = dates[-k]
    return res[res["race_date"] < cutoff], res[res["race_date"] >= cutoff]


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_win_probabilities_beat_lane_baseline(spark, request, which):
    root = request.getfixturevalue(which)
    train, test = _split(root)
    got = models.win_probability_model(spark, root).toPandas()
    key = ["race_date", "venue_id", "race_no", "lane"]
    got["race_date"] = pd.to_datetime(got["race_date"])
    test = test.assign(race_date=pd.to_datetime(test["race_date"]))
    m = test.merge(got, on=key, how="left")
    assert m["win_prob"].notna().all() and len(got) == len(test)
    sums = m.groupby(["race_date", "venue_id", "race_no"])["win_prob"].sum()
    assert np.allclose(sums, 1.0, atol=1e-6)
    y = (m["f"] == "01").astype(float)
    share = train.assign(w=(train["f"] == "01").astype(float)).groupby("lane")["w"].mean()
    base = m["lane"].map(share).fillna(0.0)
    base = base / base.groupby([m["race_date"], m["venue_id"], m["race_no"]]).transform("sum")

    def logloss(p):
        p = np.clip(p, 1e-15, 1)
        return float(-(y * np.log(p) + (1 - y) * np.log(np.clip(1 - p, 1e-15, 1))).mean())

    assert logloss(m["win_prob"]) <= logloss(base)


def _tau_b(x, y):
    n = len(x)
    conc = disc = tx = ty = 0
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
            if dx == 0 and dy == 0:
                continue
            if dx == 0:
                tx += 1
            elif dy == 0:
                ty += 1
            elif dx == dy:
                conc += 1
            else:
                disc += 1
    denom = math.sqrt((conc + disc + tx) * (conc + disc + ty))
    return (conc - disc) / denom if denom else 0.0


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_finish_order_beats_lane_order(spark, request, which):
    root = request.getfixturevalue(which)
    _, test = _split(root)
    got = models.finish_order_ranker(spark, root).toPandas()
    got["race_date"] = pd.to_datetime(got["race_date"])
    test = test.assign(race_date=pd.to_datetime(test["race_date"]))
    m = test.merge(got, on=["race_date", "venue_id", "race_no", "lane"])
    assert len(m) == len(test)
    model_tau, lane_tau = [], []
    for _, race in m.groupby(["race_date", "venue_id", "race_no"]):
        if len(race) < 2:
            continue
        assert sorted(race["predicted_rank"]) == list(range(1, len(race) + 1))
        placed = race["f"].str.fullmatch(r"0[1-6]")
        actual = np.where(placed, race["f"].where(placed, "99").astype(int), 99)
        model_tau.append(_tau_b(list(race["predicted_rank"]), list(actual)))
        lane_tau.append(_tau_b(list(race["lane"]), list(actual)))
    assert np.mean(model_tau) >= np.mean(lane_tau)
