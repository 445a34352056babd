"""Declared schemas of the raw racing feeds.

Every reader applies these schemas instead of inferring them, so a feed
that changes shape fails loudly and timestamps stay wall-clock
(``timestamp_ntz``) values with no time zone attached.
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DateType()
_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_F = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RACE_KEY = ("race_date", "venue_id", "race_no")

VENUES = _schema(
    ("venue_id", _I), ("venue_name", _S), ("home_branch", _S), ("water", _S),
    ("tidal", _B), ("night_racing", _B), ("course_length_m", _I),
)

RACER_TERMS = _schema(
    ("racer_id", _L), ("term", _S), ("racer_name", _S), ("branch", _S),
    ("racer_class", _S), ("sex", _S), ("birth_date", _D), ("weight_kg", _F),
    ("win_rate", _F), ("top_two_pct", _F), ("starts", _I), ("published_on", _D),
)

RACE_CARDS = _schema(
    ("race_date", _D), ("venue_id", _I), ("race_no", _I), ("series_title", _S),
    ("series_day", _I), ("grade", _S), ("race_name", _S), ("distance_m", _I),
    ("deadline_at", _TS), ("fetched_at", _TS),
)

CARD_ENTRIES = _schema(
    ("race_date", _D), ("venue_id", _I), ("race_no", _I), ("lane", _I),
    ("racer_id", _L), ("racer_name", _S), ("racer_class", _S), ("branch", _S),
    ("age", _I), ("weight_kg", _F), ("f_count", _I), ("l_count", _I),
    ("avg_st", _F), ("national_win_rate", _F), ("national_top_two_pct", _F),
    ("local_win_rate", _F), ("motor_no", _I), ("motor_top_two_pct", _F),
    ("boat_no", _I), ("boat_top_two_pct", _F), ("fetched_at", _TS),
)

EXHIBITIONS = _schema(
    ("race_date", _D), ("venue_id", _I), ("race_no", _I), ("lane", _I),
    ("exhibition_time", _F), ("tilt", _F), ("st_course", _I), ("st_timing", _S),
    ("parts_replaced", _S), ("propeller", _S), ("weight_adjust_kg", _F),
    ("published_at", _TS),
)

RACE_RESULTS = _schema(
    ("race_date", _D), ("venue_id", _I), ("race_no", _I), ("finish", _S),
    ("lane", _I), ("racer_id", _L), ("course", _I), ("start_timing", _S),
    ("race_time", _S),
)

RACE_REPORTS = _schema(
    ("race_date", _D), ("venue_id", _I), ("race_no", _I), ("revision", _I),
    ("status", _S), ("technique", _S), ("weather", _S), ("wind_dir", _I),
    ("wind_mps", _I), ("wave_cm", _I), ("air_temp_c", _F), ("water_temp_c", _F),
    ("refund_lanes", T.ArrayType(_I, True)), ("note", _S), ("published_at", _TS),
)

PAYOUTS = _schema(
    ("race_date", _D), ("venue_id", _I), ("race_no", _I), ("bet_type", _S),
    ("combination", _S), ("payout_yen", _L), ("popularity", _I),
)

ODDS_SNAPS = _schema(
    ("race_date", _D), ("venue_id", _I), ("race_no", _I), ("bet_type", _S),
    ("combination", _S), ("odds", _F), ("odds_high", _F), ("taken_at", _TS),
    ("received_at", _TS),
)

POLL_SCHEDULE = _schema(("minutes_before", _L), ("slot_seconds", _L))

SCHEMAS: dict[str, T.StructType] = {
    "venues": VENUES,
    "racer_terms": RACER_TERMS,
    "race_cards": RACE_CARDS,
    "card_entries": CARD_ENTRIES,
    "exhibitions": EXHIBITIONS,
    "race_results": RACE_RESULTS,
    "race_reports": RACE_REPORTS,
    "payouts": PAYOUTS,
    "odds_snaps": ODDS_SNAPS,
    "poll_schedule": POLL_SCHEDULE,
}
