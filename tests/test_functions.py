"""Racing rules and text normalisation as column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wakeline.functions import racing as R
from wakeline.functions.text import canonical_name, nfkc


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_start_timings(spark):
    got = _eval(spark, ["0.12", ".12", "F.03", " .07 ", "L", None, "abc"], R.start_seconds)
    assert got[:4] == pytest.approx([0.12, 0.12, -0.03, 0.07])
    assert got[4:] == [None, None, None]


def test_race_times(spark):
    got = _eval(spark, ["1'49\"8", "2'03\"0", "1'4\"8", None, "x"], R.race_seconds)
    assert got[:2] == pytest.approx([109.8, 123.0])
    assert got[2:] == [None, None, None]


def test_places_points_and_status(spark):
    codes = ["01", " 02", "06", "F", "L", "K0", "S1"]
    assert _eval(spark, codes, R.place) == [1, 2, 6, None, None, None, None]
    assert _eval(spark, codes, R.points) == [10, 8, 1, 0, 0, 0, 0]
    assert _eval(spark, codes, R.finish_status) == [
        "placed", "placed", "placed", "flying", "late", "absent", "disqualified"]


def test_grade_codes(spark):
    got = _eval(spark, ["SG", "GⅠ", "G1", " GⅡ", "G3", "一般", "G9"], R.grade_code)
    assert got == ["SG", "G1", "G1", "G2", "G3", "IP", None]


def test_terms(spark):
    import datetime as dt

    got = _eval(spark, [dt.date(2019, 6, 30), dt.date(2019, 7, 1)], R.term_of_date, "date")
    assert got == ["2019H1", "2019H2"]
    assert _eval(spark, ["2019H1", "2019H2"], R.term_end) == [dt.date(2019, 6, 30),
                                                               dt.date(2019, 12, 31)]
    assert _eval(spark, ["2019H2"], R.term_index) == [2019 * 2 + 1]


def test_canonical_names(spark):
    # Made-up racer names in width and spacing variants.
    raw = ["ヤマダ　タロウ", "ﾔﾏﾀﾞ タロウ", " ヤマダ  タロウ ", None]
    got = _eval(spark, raw, canonical_name)
    assert got[:3] == ["ヤマダ タロウ"] * 3 and got[3] is None
    assert _eval(spark, ["ＡＢＣ１２"], nfkc) == ["ABC12"]
