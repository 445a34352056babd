"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest

from wakeline.plans import payouts, racers

from conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_racers_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = duck(root, """select venue_id, year(race_date) y, count(distinct racer_id) n
                          from race_results group by 1, 2""")
    got = racers.approx_distinct_racers(spark, root).toPandas()
    m = got.merge(exact, left_on=["venue_id", "year"], right_on=["venue_id", "y"])
    assert len(m) == len(exact) == len(got)
    assert ((m["racers_est"] - m["n"]).abs() <= 0.05 * m["n"]).all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_payout_quantiles_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    values = duck(root, """select lower(trim(bet_type)) bt, payout_yen
                           from (select distinct * from payouts)""")
    got = payouts.approx_payout_quantiles(spark, root).toPandas()
    for row in got.itertuples():
        v = values[values["bt"] == row.bet_type]["payout_yen"]
        assert row.n == len(v)
        for q, est in ((0.5, row.p50_yen), (0.9, row.p90_yen), (0.99, row.p99_yen)):
            assert est in set(v)
            assert (v <= est).mean() >= q - 0.01
            assert (v < est).mean() <= q + 0.01


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_trifectas_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    exact = duck(root, """with t as (select venue_id, trim(combination) c
                                     from (select distinct * from payouts)
                                     where lower(trim(bet_type)) = 'trifecta')
                          select venue_id, c combination, count(*) wins,
                                 count(*) / sum(count(*)) over (partition by venue_id) s,
                                 sum(count(*)) over (partition by venue_id) n
                          from t group by 1, 2""")
    got = payouts.frequent_trifectas_approx(spark, root).toPandas()
    m = exact.merge(got, on=["venue_id", "combination"], how="left")
    heavy = m[m["s"] >= 0.02]
    assert heavy["est_wins"].notna().all()
    assert m[m["s"] < 0.015]["est_wins"].isna().all()
    rep = m[m["est_wins"].notna()]
    assert ((rep["est_wins"] - rep["wins"]).abs() <= 0.005 * rep["n"]).all()


def test_misra_gries_summary_is_bounded(spark):
    from wakeline.operators.sketches import misra_gries

    # A skewed made-up stream: item "a" holds a third of the rows.
    rows = [("v", "a")] * 300 + [("v", f"x{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "g string, item string").repartition(4)
    summary = misra_gries(df, "g", "item", capacity=9).toPandas()
    assert len(summary) <= 9
    est = dict(zip(summary["item"], summary["__c"]))
    assert 300 - 900 / 10 <= est["a"] <= 300
