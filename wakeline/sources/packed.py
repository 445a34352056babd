"""Odds rows packed by page, and functions over all odds of one race.

Odds arrive in pages: all combinations of one bet type, as polled and received at one moment.  A
packed page is one row with lists of its combinations and odds.  So what the rows of a page share
is moved and stored once, which makes a shuffle of all odds several times smaller.  Rows that don't
arrive page by page are packed in shorter lists; nothing else depends on their order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored as store
from .pages import BROADCAST_PAGES
from .schemas import RACE_KEY

# The functions below run in tasks; ship them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RACE = list(RACE_KEY)
PAGE = RACE + ["bet_type", "taken_at", "received_at"]
ODDS_LISTS = ["combination", "odds"]
LISTS = [*ODDS_LISTS, "odds_high"]
PACKED_SCHEMA = ("race_date date, venue_id int, race_no int, bet_type string, taken_at timestamp_ntz, "
                 "received_at timestamp_ntz, combination array<string>, odds array<double>, odds_high array<double>, "
                 "size int, repeats boolean")
NEVER = np.iinfo(np.int64).min    # stands for a missing time, which sorts first


def _codes(column: pa.Array) -> np.ndarray:
    """Numbers that are equal where the values are; nulls equal each other."""
    return column.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _pages(batch: pa.RecordBatch, lists: list[str]) -> tuple[np.ndarray, list[pa.Array]]:
    """Where the pages of some rows begin, and the pages' columns and lists."""
    starts = np.zeros(batch.num_rows, dtype=bool)
    starts[0] = True
    for name in PAGE:
        starts[pc.run_end_encode(batch[name]).run_ends.to_numpy()[:-1]] = True
    first = np.flatnonzero(starts)
    ends = pa.array(np.append(first, batch.num_rows).astype(np.int32))
    return starts, ([batch[name].take(pa.array(first)) for name in PAGE]
                    + [pa.ListArray.from_arrays(ends, batch[name]) for name in lists])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        starts, columns = _pages(batch, LISTS)
        size, names = np.diff(np.append(np.flatnonzero(starts), batch.num_rows)).astype(np.int32), _codes(batch["combination"])
        different = np.unique((np.cumsum(starts) - 1) * (names.max() + 1) + names) // (names.max() + 1)
        repeats = np.bincount(different, minlength=len(size)) < size
        yield pa.RecordBatch.from_arrays([*columns, pa.array(size), pa.array(repeats)],
                                         names=[*PAGE, *LISTS, "size", "repeats"])


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` of an odds feed by page, with their number and whether a combination comes twice.

    Neighbouring rows of one page are packed together, without moving any row.
    """
    return rows.select(*PAGE, *LISTS).mapInArrow(_pack, PACKED_SCHEMA)


def _pack_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays(_pages(batch, ODDS_LISTS)[1], names=[*PAGE, *ODDS_LISTS])


def packed_odds(rows: DataFrame) -> DataFrame:
    """Like :func:`packed`, but only the pages' combinations and odds."""
    return rows.select(*PAGE, *ODDS_LISTS).mapInArrow(_pack_odds, PACKED_SCHEMA.split(", odds_high")[0])


def distinct_sizes(pages: DataFrame) -> DataFrame:
    """Packed pages' keys with numbers of rows that add up to the different rows.

    Only pages that came in several parts or have a combination twice are compared row by row.
    """
    key = F.xxhash64(*PAGE)
    keys = pages.select(key.alias("page"), "repeats").groupBy("page").agg(
        F.count(F.lit(1)).alias("parts"), F.max("repeats").alias("repeats"))
    repeats = store(keys.filter("parts > 1 or repeats").select("page"), "repeated_pages")
    if repeats.count() <= BROADCAST_PAGES:
        repeats = F.broadcast(repeats)
    once = pages.join(repeats, key == F.col("page"), "left_anti").select(*PAGE, "size")
    again = (pages.join(repeats, key == F.col("page"), "left_semi")
                  .select(*PAGE, F.inline(F.arrays_zip(*LISTS))).distinct().select(*PAGE, F.lit(1).alias("size")))
    return once.unionByName(again)


def by_race(pages: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to the packed pages of each race, a few thousand odds."""
    lists = [name for name in LISTS if name in pages.columns]
    return pages.select(*PAGE, *lists).groupBy(*RACE).applyInArrow(function, schema)


class _Odds:
    """All odds of one race, ordered by combination, then poll, arrival and odds; missing values first."""

    def __init__(self, pages: pa.Table):
        pages = pages.combine_chunks()
        lists = {name: pages[name].combine_chunks() for name in LISTS if name in pages.column_names}
        parent = pc.list_parent_indices(lists["combination"]).to_numpy()
        columns = {name: pc.list_flatten(values) for name, values in lists.items()}
        columns.setdefault("odds_high", pa.nulls(len(parent), pa.float64()))
        names, types = _codes(columns["combination"]), _codes(pages["bet_type"].combine_chunks())[parent]
        taken, received = (pages[name].cast(pa.int64()).fill_null(NEVER).to_numpy()[parent]
                           for name in ("taken_at", "received_at"))
        ticket = types * (names.max(initial=0) + 1) + names
        value = {name: columns[name].fill_null(0.0).to_numpy() for name in LISTS[1:]}
        known = {name: columns[name].is_valid().to_numpy(zero_copy_only=False) for name in LISTS[1:]}
        order = np.lexsort((received, taken, ticket))
        # Few rows share ticket, poll and arrival; only those are put in order of their odds.
        tied = np.zeros(len(order), dtype=bool)
        tied[1:] = np.all([k[order[1:]] == k[order[:-1]] for k in (ticket, taken, received)], axis=0)
        tied[:-1] |= tied[1:]
        rows = order[tied]
        order[tied] = rows[np.lexsort([k[rows] for k in (value["odds_high"], known["odds_high"], value["odds"], known["odds"],
                                                         received, taken, ticket)])]
        self.ticket, self.taken, self.received = ticket[order], taken[order], received[order]
        self.odds, self.known = value["odds"][order], known["odds"][order]
        self.high, self.high_known = value["odds_high"][order], known["odds_high"][order]
        self._race, self._types, self._names = pages.select(RACE).slice(0, 1), pages["bet_type"].combine_chunks(), columns["combination"]
        self._parent, self._order = parent, order

    def race(self, rows: int) -> list[pa.Array]:
        """The race's key, ``rows`` times."""
        return [self._race[name].combine_chunks().take(pa.array(np.zeros(rows, dtype=np.int64))) for name in RACE]

    def tickets(self, at: np.ndarray) -> list[pa.Array]:
        """Bet types and combinations of the rows ``at``."""
        rows = self._order[at]
        return [self._types.take(pa.array(self._parent[rows])), self._names.take(pa.array(rows))]

    def last_of_polls(self) -> np.ndarray:
        """Whether a row is the one received last among those of its combination and poll."""
        last = np.ones(len(self.ticket), dtype=bool)
        last[:-1] = (self.ticket[1:] != self.ticket[:-1]) | (self.taken[1:] != self.taken[:-1])
        return last


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _times(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=values == NEVER).cast(pa.timestamp("us"))


BARS_SCHEMA = ("race_date date, venue_id int, race_no int, bet_type string, combination string, "
               "window_start timestamp_ntz, open double, high double, low double, close double, polls bigint")


def race_bars(minutes: int) -> Callable[[pa.Table], pa.Table]:
    """Open, high, low and close odds of a race's combinations in windows of poll time."""
    length = minutes * 60_000_000

    def bars(pages: pa.Table) -> pa.Table:
        o = _Odds(pages)
        at = np.flatnonzero(o.last_of_polls() & o.known & (o.taken != NEVER))
        odds, window = o.odds[at], o.taken[at] // length * length
        first = _starts(o.ticket[at], window) if len(at) else at
        polls = np.diff(np.append(first, len(at)))
        high, low = (f.reduceat(odds, first) if len(at) else odds for f in (np.maximum, np.fmin))
        return pa.Table.from_arrays(
            [*o.race(len(first)), *o.tickets(at[first]), _times(window[first]), pa.array(odds[first]), pa.array(high),
             pa.array(low), pa.array(odds[first + polls - 1]), pa.array(polls)],
            names=[*RACE, "bet_type", "combination", "window_start", "open", "high", "low", "close", "polls"])

    return bars


LATEST_SCHEMA = ("race_date date, venue_id int, race_no int, bet_type string, combination string, "
                 "__best struct<taken_at: timestamp_ntz, received_at: timestamp_ntz, odds: double, odds_high: double>, "
                 "__polls array<timestamp_ntz>, last_received_at timestamp_ntz")


def race_latest(pages: pa.Table) -> pa.Table:
    """Per combination of a race: the last snapshot, all poll times and the last arrival."""
    o = _Odds(pages)
    first = _starts(o.ticket)
    last = np.append(first[1:], len(o.ticket)) - 1
    best = pa.StructArray.from_arrays(
        [_times(o.taken[last]), _times(o.received[last]), pa.array(o.odds[last], mask=~o.known[last]),
         pa.array(o.high[last], mask=~o.high_known[last])], names=["taken_at", "received_at", "odds", "odds_high"])
    polls = o.last_of_polls() & (o.taken != NEVER)
    ends = np.append(0, np.cumsum(polls)[last]).astype(np.int32)
    return pa.Table.from_arrays(
        [*o.race(len(first)), *o.tickets(first), best, pa.ListArray.from_arrays(pa.array(ends), _times(o.taken[polls])),
         _times(np.maximum.reduceat(o.received, first))],
        names=[*RACE, "bet_type", "combination", "__best", "__polls", "last_received_at"])


SERIES_SCHEMA = ("race_date date, venue_id int, race_no int, bet_type string, combination string, "
                 "polls array<struct<taken_at: timestamp_ntz, odds: double>>")


def race_series(pages: pa.Table) -> pa.Table:
    """Per combination of a race: its polls in order of time, each with the odds received last."""
    o = _Odds(pages)
    at = np.flatnonzero(o.last_of_polls())
    first = _starts(o.ticket[at])
    polls = pa.StructArray.from_arrays([_times(o.taken[at]), pa.array(o.odds[at], mask=~o.known[at])],
                                       names=["taken_at", "odds"])
    ends = np.append(first, len(at)).astype(np.int32)
    return pa.Table.from_arrays([*o.race(len(first)), *o.tickets(at[first]), pa.ListArray.from_arrays(pa.array(ends), polls)],
                                names=[*RACE, "bet_type", "combination", "polls"])


ALERTS_SCHEMA = ("race_date date, venue_id int, race_no int, alerts array<struct<bet_type: string, combination: string, "
                 "alert_at: timestamp_ntz, odds: double, peak_odds: double>>")


def race_alerts(pages: pa.Table) -> pa.Table:
    """One row for a race: its combinations' first polls with at most half the greatest odds before."""
    o = _Odds(pages)
    last = o.last_of_polls()
    # Polls without a time can't be told to be the same one.
    last[:-1] |= (o.taken[:-1] == NEVER) & ((o.received[1:] != o.received[:-1]) | (o.odds[1:] != o.odds[:-1]))
    at = np.flatnonzero(last & o.known)
    polls = pd.DataFrame({"ticket": o.ticket[at], "odds": o.odds[at]})
    polls["peak"] = polls.groupby("ticket")["odds"].cummax().groupby(polls["ticket"]).shift()
    crashed = polls[polls["odds"] <= polls["peak"] / 2].drop_duplicates("ticket")
    rows = at[crashed.index.to_numpy()]
    alerts = pa.StructArray.from_arrays(
        [*o.tickets(rows), _times(o.taken[rows]), pa.array(o.odds[rows]), pa.array(crashed["peak"].to_numpy())],
        names=["bet_type", "combination", "alert_at", "odds", "peak_odds"])
    return pa.Table.from_arrays([*o.race(1), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), alerts)],
                                names=[*RACE, "alerts"])
