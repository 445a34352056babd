"""Column expressions for the rules of six-boat racing.

All functions return Spark ``Column`` objects evaluated inside the JVM, so
they stay within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placings printed in a result: 01..06 are finishing places.
PLACES = ["01", "02", "03", "04", "05", "06"]
# Every finish code a result may carry: places, flying start, late start,
# absent before/after the exhibition, and the three disqualifications.
FINISH_CODES = PLACES + ["F", "L", "K0", "K1", "S0", "S1", "S2"]
ABSENT = ["K0", "K1"]
DISQUALIFIED = ["S0", "S1", "S2"]
# Points awarded for places 1..6 in the qualifying standings and rate tables.
PLACE_POINTS = [10, 8, 6, 4, 2, 1]
# Grade as printed (two spellings for the G grades) and its code.
GRADE_CODES = {
    "SG": "SG",
    "GⅠ": "G1", "G1": "G1",
    "GⅡ": "G2", "G2": "G2",
    "GⅢ": "G3", "G3": "G3",
    "一般": "IP",
}
# The race name of a meeting's final.
FINAL_RACE_NAME = "優勝戦"
# Heat (qualifying) race names start with this word.
HEAT_PREFIX = "予選"
BET_TYPES = ["win", "place", "exacta", "quinella", "wide", "trifecta", "trio"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finish_code(c: str | Column = "finish") -> Column:
    """The finish code with surrounding spaces removed."""
    return F.trim(col(c))


def place(c: str | Column = "finish") -> Column:
    """Integer finishing place for 01..06, otherwise null."""
    f = finish_code(c)
    return F.when(f.isin(PLACES), f.cast("int"))


def points(c: str | Column = "finish") -> Column:
    """Standings points: 10, 8, 6, 4, 2, 1 for places 1..6, else 0."""
    p = place(c)
    expr = F.lit(0)
    for i in range(len(PLACE_POINTS), 0, -1):
        expr = F.when(p == i, F.lit(PLACE_POINTS[i - 1])).otherwise(expr)
    return expr


def is_start(c: str | Column = "finish") -> Column:
    """True unless the boat was absent (K0, K1)."""
    return ~finish_code(c).isin(ABSENT)


def is_win(c: str | Column = "finish") -> Column:
    return finish_code(c) == "01"


def is_top_two(c: str | Column = "finish") -> Column:
    return finish_code(c).isin("01", "02")


def finish_status(c: str | Column = "finish") -> Column:
    f = finish_code(c)
    return (F.when(f.isin(PLACES), "placed")
             .when(f == "F", "flying")
             .when(f == "L", "late")
             .when(f.isin(ABSENT), "absent")
             .when(f.isin(DISQUALIFIED), "disqualified"))


def start_seconds(c: str | Column) -> Column:
    """Parse a start timing: '0.12' or '.12' -> 0.12, 'F.03' -> -0.03."""
    t = F.trim(col(c))
    plain = F.regexp_extract(t, r"^([0-9]*\.[0-9]+)$", 1)
    early = F.regexp_extract(t, r"^F([0-9]*\.[0-9]+)$", 1)
    return (F.when(t.rlike(r"^[0-9]*\.[0-9]+$"), plain.cast("double"))
             .when(t.rlike(r"^F[0-9]*\.[0-9]+$"), -early.cast("double")))


def plain_start_seconds(c: str | Column) -> Column:
    """Parse only on-time timings ('0.15', '.15'); anything else is null."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[0-9]*\.[0-9]+$"),
                  F.regexp_extract(t, r"^([0-9]*\.[0-9]+)$", 1).cast("double"))


def race_seconds(c: str | Column = "race_time") -> Column:
    """Parse a race time m'ss"t into seconds (1'49"8 -> 109.8)."""
    t = F.trim(col(c))
    pattern = r"""^([0-9]+)'([0-9]{2})"([0-9])$"""
    ok = t.rlike(pattern)
    m = F.regexp_extract(t, pattern, 1).cast("double")
    s = F.regexp_extract(t, pattern, 2).cast("double")
    d = F.regexp_extract(t, pattern, 3).cast("double")
    return F.when(ok, m * 60 + s + d / 10)


def term_of_date(c: str | Column = "race_date") -> Column:
    """Half-year term of a date: 2019H1 (Jan-Jun) or 2019H2 (Jul-Dec)."""
    d = col(c)
    return F.concat(F.year(d).cast("string"),
                    F.when(F.month(d) <= 6, F.lit("H1")).otherwise(F.lit("H2")))


TERM_PATTERN = r"^[0-9]{4}H[12]$"


def clean_term(c: str | Column = "term") -> Column:
    return F.trim(col(c))


def is_valid_term(c: str | Column = "term") -> Column:
    return clean_term(c).rlike(TERM_PATTERN)


def term_index(c: str | Column = "term") -> Column:
    """Half-years since year 0: consecutive terms differ by one."""
    t = clean_term(c)
    return F.substring(t, 1, 4).cast("int") * 2 + F.substring(t, 6, 1).cast("int") - 1


def term_of_index(c: str | Column) -> Column:
    i = col(c)
    return F.concat(F.floor(i / 2).cast("int").cast("string"),
                    F.when(i % 2 == 0, F.lit("H1")).otherwise(F.lit("H2")))


def term_start(c: str | Column = "term") -> Column:
    t = clean_term(c)
    return F.make_date(F.substring(t, 1, 4).cast("int"),
                       F.when(F.substring(t, 6, 1) == "1", 1).otherwise(7), F.lit(1))


def term_end(c: str | Column = "term") -> Column:
    t = clean_term(c)
    return F.make_date(F.substring(t, 1, 4).cast("int"),
                       F.when(F.substring(t, 6, 1) == "1", 6).otherwise(12),
                       F.when(F.substring(t, 6, 1) == "1", 30).otherwise(31))


def grade_code(c: str | Column = "grade") -> Column:
    g = F.trim(col(c))
    expr = F.lit(None).cast("string")
    for printed, code in GRADE_CODES.items():
        expr = F.when(g == printed, F.lit(code)).otherwise(expr)
    return expr


def is_final(c: str | Column = "race_name") -> Column:
    return F.trim(col(c)) == FINAL_RACE_NAME


def is_heat(c: str | Column = "race_name") -> Column:
    return F.trim(col(c)).startswith(HEAT_PREFIX)


def month_start(c: str | Column = "race_date") -> Column:
    return F.trunc(col(c), "month")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in fractional seconds, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1_000_000.0)


def meeting_start(race_date: str | Column = "race_date",
                  series_day: str | Column = "series_day") -> Column:
    """First day of the meeting a race belongs to."""
    return F.date_sub(col(race_date), col(series_day) - 1)


def bet_type(c: str | Column = "bet_type") -> Column:
    return F.lower(F.trim(col(c)))
