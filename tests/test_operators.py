"""Core operators against direct computations on random inputs with ties and nulls."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wakeline.operators.core import global_rank, islands, latest_by, mode_value

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 4)),
              st.integers(0, 2), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
    min_size=1, max_size=40)


@SETTINGS
@given(rows=rows_strategy)
def test_latest_by_keeps_the_greatest_row(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, r int, v string").repartition(3)
    got = {r["k"]: (r["t"], r["r"], r["v"])
           for r in latest_by(df, ["k"], ["t", "r"]).collect()}

    def key(row):
        # Spark orders nulls first, so a null compares below every value.
        return tuple((x is not None, x if x is not None else 0) for x in row[1:])

    want = {}
    for row in rows:
        if row[0] not in want or key(row) > key((row[0],) + want[row[0]]):
            want[row[0]] = row[1:]
    assert got == want


@SETTINGS
@given(values=st.lists(st.integers(0, 6), min_size=1, max_size=60))
def test_global_rank_is_competition_rank(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)],
                               "id int, score double").repartition(4)
    got = {r["id"]: r["score_rank"] for r in global_rank(df, "score", "score_rank", buckets=4)
           .collect()}
    want = {i: 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}
    assert got == want


@SETTINGS
@given(flags=st.lists(st.booleans(), min_size=1, max_size=30))
def test_islands_number_runs(spark, flags):
    df = spark.createDataFrame([(1, i, f) for i, f in enumerate(flags)], "g int, i int, b boolean")
    got = [r["run"] for r in islands(df, ["g"], [F.col("i")], F.col("b"), "run")
           .orderBy("i").collect()]
    want, n = [], 0
    for f in flags:
        n += int(f)
        want.append(n)
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.sampled_from("xyz"))),
                     min_size=1, max_size=40))
def test_mode_value_prefers_smallest_on_ties(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    got = {r["k"]: r["m"] for r in mode_value(df, ["k"], "v", "m").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        counts = {}
        for kk, v in rows:
            if kk == k and v is not None:
                counts[v] = counts.get(v, 0) + 1
        if counts:
            top = max(counts.values())
            want[k] = min(v for v, c in counts.items() if c == top)
    assert got == want
