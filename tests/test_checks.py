"""Jobs whose rules need Unicode or list logic, checked against direct Python computations."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from bisect import bisect_right
from fractions import Fraction

import pytest

from wakeline.plans import meetings, quality, racers, reports
from wakeline.sources import SCHEMAS

from conftest import RACE_TABLES, assert_same_rows, duck


def canon(s):
    return None if s is None else " ".join(unicodedata.normalize("NFKC", s).split())


def test_winning_combinations_with_dead_heats(spark):
    d = dt.date(2024, 3, 1)
    res_schema = SCHEMAS["race_results"]
    # Made-up results: race 1 has a dead heat for first, race 2 a dead heat
    # for third, race 3 only two placed boats, race 4 agrees with its payouts.
    rows = [(d, 1, 1, "01", 1, 1, 1, ".1", None), (d, 1, 1, "01", 2, 2, 2, ".1", None),
            (d, 1, 1, "03", 3, 3, 3, ".1", None), (d, 1, 1, "F", 4, 4, 4, "F.01", None),
            (d, 1, 2, "01", 4, 5, 4, ".1", None), (d, 1, 2, "02", 1, 6, 1, ".1", None),
            (d, 1, 2, "03", 2, 7, 2, ".1", None), (d, 1, 2, "03", 3, 8, 3, ".1", None),
            (d, 1, 3, "01", 5, 9, 5, ".1", None), (d, 1, 3, "02", 6, 10, 6, ".1", None),
            (d, 1, 3, "S0", 1, 11, 1, ".1", None),
            (d, 1, 4, "01", 1, 12, 1, ".1", None), (d, 1, 4, "02", 2, 13, 2, ".1", None),
            (d, 1, 4, "03", 3, 14, 3, ".1", None)]
    results = spark.createDataFrame(rows, res_schema)
    rep_cols = [f.name for f in SCHEMAS["race_reports"].fields]
    rep = [tuple({"race_date": d, "venue_id": 1, "race_no": n, "revision": 1, "status": "final",
                  "published_at": dt.datetime(2024, 3, 1, 12)}.get(c) for c in rep_cols)
           for n in (1, 2, 3, 4)]
    reps = spark.createDataFrame(rep, SCHEMAS["race_reports"])
    pays = spark.createDataFrame(
        [(d, 1, 1, "win", "1", 100, 1), (d, 1, 1, "exacta", "1-2", 100, 1),
         (d, 1, 2, "win", "4", 100, 1), (d, 1, 2, "exacta", "4-1", 100, 1),
         (d, 1, 2, "trifecta", "4-1-2", 100, 1), (d, 1, 2, "trifecta", "4-1-3", 100, 1),
         (d, 1, 3, "win", "5", 100, 1), (d, 1, 3, "exacta", "5-6", 100, 1),
         (d, 1, 4, "win", "1", 100, 1), (d, 1, 4, "exacta", "1-2", 100, 1),
         (d, 1, 4, "trifecta", "1-2-3", 100, 1)], SCHEMAS["payouts"])
    got = {(r["race_no"], r["bet_type"]): (r["expected"], r["published"])
           for r in quality.reconcile_winners(reps, results, pays).collect()}
    assert got == {
        (1, "win"): (["1", "2"], ["1"]),
        (1, "exacta"): (["1-2", "2-1"], ["1-2"]),
        (1, "trifecta"): (["1-2-3", "2-1-3"], []),
    }


def test_incident_keywords_match_any_width(spark):
    cols = [f.name for f in SCHEMAS["race_reports"].fields]
    d = dt.date(2023, 7, 2)
    # Made-up notes: half-width katakana, a repeated keyword and no incident.
    notes = ["4号艇ｴﾝｽﾄ、1周2Mで転覆", "転覆 転覆", "異常なし", None]
    rows = [tuple({"race_date": d, "venue_id": 5, "race_no": i + 1, "revision": 1,
                   "status": "final", "note": n,
                   "published_at": dt.datetime(2023, 7, 2, 18)}.get(c) for c in cols)
            for i, n in enumerate(notes)]
    got = reports.count_incidents(spark.createDataFrame(rows, SCHEMAS["race_reports"]))
    counts = {r["keyword"]: r["races"] for r in got.collect()}
    assert counts == {"転覆": 2, "エンスト": 1}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_data_quality_profile(spark, request, which):
    root = request.getfixturevalue(which)
    got = quality.data_quality_report(spark, root).toPandas()
    expected = []
    for t in RACE_TABLES:
        cols = [f.name for f in SCHEMAS[t].fields]
        rows = duck(root, f"select count(*) n from {t}")["n"][0]
        distinct = duck(root, f"select count(*) n from (select distinct * from {t})")["n"][0]
        for c in cols:
            st = duck(root, f"select count(*) - count({c}) nulls, count(distinct {c}) d from {t}")
            expected.append((t, c, int(rows), int(rows - distinct), int(st["nulls"][0]),
                             int(st["d"][0])))
    import pandas as pd

    want = pd.DataFrame(expected, columns=["table_name", "column_name", "rows", "repeated_rows",
                                           "null_count", "distinct_count"])
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_name_variants(spark, request, which):
    root = request.getfixturevalue(which)
    raw = duck(root, """select racer_id, racer_name, published_on seen from racer_terms
                        union all select racer_id, racer_name, race_date from card_entries""")
    raw["canonical_name"] = raw["racer_name"].map(canon)
    want = (raw.groupby(["racer_id", "canonical_name"])
               .agg(first_seen=("seen", "min"), last_seen=("seen", "max"),
                    raw_variants=("racer_name", lambda s: sorted(set(s))),
                    n_rows=("seen", "size")).reset_index())
    got = racers.racer_name_variants(spark, root).toPandas()
    assert_same_rows(got, want[list(got.columns)])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_meeting_titles(spark, request, which):
    root = request.getfixturevalue(which)
    cards = duck(root, """with c as (select *, row_number() over (
                              partition by race_date, venue_id, race_no
                              order by fetched_at desc, series_title desc, race_name desc) rn
                            from race_cards)
                          select venue_id, race_date - (series_day - 1)::int start_date, series_title
                          from c where rn = 1""")
    cards["t"] = cards["series_title"].map(lambda s: unicodedata.normalize("NFKC", s).strip(" "))
    rows = []
    for (v, sd), g in cards.groupby(["venue_id", "start_date"]):
        counts = g["t"].value_counts()
        top = min(counts.index[counts == counts.max()])
        m = re.match(r"^第([0-9]+)回\s*(.*)$", top, re.S)
        rows.append((v, sd, top, int(m.group(1)) if m else None, m.group(2) if m else top))
    import pandas as pd

    want = pd.DataFrame(rows, columns=["venue_id", "start_date", "title", "edition", "core_title"])
    got = meetings.meeting_title_parse(spark, root).toPandas()
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_career_summary(spark, request, which):
    root = request.getfixturevalue(which)
    want = duck(root, """
        with r as (select distinct * from race_results),
        c as (select racer_id, min(race_date) first_race, max(race_date) last_race,
                     sum(case when trim(finish) not in ('K0','K1') then 1 else 0 end)::bigint starts,
                     sum(case when trim(finish) = '01' then 1 else 0 end)::bigint wins,
                     sum(case trim(finish) when '01' then 10 when '02' then 8 when '03' then 6
                         when '04' then 4 when '05' then 2 when '06' then 1 else 0 end) pts,
                     count(distinct case when trim(finish) not in ('K0','K1') then venue_id end) venues
              from r group by 1),
        h as (select racer_id, arg_max(racer_name, (trim(term), published_on, racer_name, racer_class)) nm,
                     arg_max(racer_class, (trim(term), published_on, racer_name, racer_class)) class_now
              from racer_terms where regexp_matches(trim(term), '^[0-9]{4}H[12]$') group by 1)
        select c.racer_id, h.nm, h.class_now, first_race, last_race, starts, wins,
               pts / nullif(starts, 0) points_rate, venues
        from c left join h using (racer_id)""")
    want["canonical_name"] = want["nm"].map(lambda s: None if s is None else canon(s))
    got = racers.racer_career_summary(spark, root).toPandas()
    assert_same_rows(got, want[list(got.columns)])


@pytest.mark.parametrize("min_starts", [2, 4])
def test_similarity_matches_all_pairs_ranking(spark, sf01, min_starts):
    import numpy as np
    import pandas as pd

    prof = duck(sf01, f"""
        with r as (select distinct * from race_results
                   where course is not null and trim(finish) not in ('K0','K1'))
        select racer_id, count(*) n,
               {", ".join(f"sum(case when course = {c} and trim(finish) in ('01','02') then 1 else 0 end) t{c}"
                          for c in range(1, 7))}
        from r group by 1 having count(*) >= {min_starts}""")
    t = prof[[f"t{c}" for c in range(1, 7)]].to_numpy(dtype=np.int64)
    squares = (t * t).sum(axis=1)
    ids = prof["racer_id"].to_numpy()
    rows = []
    for i in range(len(ids)):
        dots = t @ t[i]
        # Exact ratios, so that equal cosines tie whatever the profiles' sizes.
        close = [Fraction(int(d) ** 2, int(q)) if q else Fraction(0) for d, q in zip(dots, squares)]
        others = [j for j in range(len(ids)) if j != i]
        ordered = sorted(close[j] for j in others)
        for j in others:
            rank = 1 + len(ordered) - bisect_right(ordered, close[j])
            if rank <= 5:
                cosine = dots[j] / np.sqrt(float(squares[i]) * float(squares[j])) if squares[i] and squares[j] else 0.0
                rows.append((ids[i], ids[j], cosine, rank))
    want = pd.DataFrame(rows, columns=["racer_id", "other_id", "similarity", "sim_rank"])
    got = racers.racer_similarity(spark, sf01, min_starts=min_starts).toPandas()
    assert_same_rows(got, want)
