"""Moments at which odds move to a new level."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ..operators.core import latest_by
from ..operators.segments import steady_stretches
from ..sources.packed import SERIES_SCHEMA, by_race, packed_odds, race_series
from .base import RK, RaceData

# Tasks run functions of this module; ship them along, so that executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENALTY = 0.1
ROWS = 2048
# The odds of so many race cards are put in order in one task, some 50 MB of packed pages.
CARDS_A_TASK = 250


def level_shifts(series: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The cuts of each row's ``polls`` (taken_at, odds), in time order, with the levels before and after."""
    keys = [c for c in series.columns if c != "polls"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                lists = part.column("polls")
                n = np.diff(lists.offsets.to_numpy())
                polls = lists.flatten()
                inside = np.arange(n.max()) < n[:, None]
                logs = np.zeros(inside.shape)
                logs[inside] = np.log(polls.field("odds").to_numpy())
                opens = steady_stretches(logs, n, penalty)[inside]
                row, first = np.repeat(np.arange(len(n)), n)[opens], np.flatnonzero(opens)
                level = np.exp(np.add.reduceat(logs[inside], first) / np.diff(np.append(first, len(opens))))
                cut = np.flatnonzero(row[1:] == row[:-1]) + 1      # stretches that follow one of the same series
                yield pa.RecordBatch.from_arrays(
                    [part.column(k).take(pa.array(row[cut])) for k in keys]
                    + [polls.field("taken_at").take(pa.array(first[cut])), pa.array(level[cut - 1]), pa.array(level[cut])],
                    [*keys, "shift_at", "level_before", "level_after"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in series.select(*keys).schema)
    return series.mapInArrow(run, f"{kinds}, shift_at timestamp_ntz, level_before double, level_after double")


def odds_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each combination's odds moved to a new level before the deadline, mere flicker left out.

    Odds are moved packed by page, so that no task sorts single polls to bring a combination's together;
    series are then cut many at a time.  The number of tasks follows the number of races, as packed pages
    take several times the room that they take in a shuffle, by whose size Spark would join partitions.
    """
    d = RaceData(spark, root)
    deadlines = latest_by(d.raw("race_cards"), RK, ["fetched_at", "deadline_at"], ["deadline_at"])
    pages = packed_odds(d.odds().filter("odds > 0")).join(d.beside_odds(deadlines), RK).filter("taken_at <= deadline_at")
    tasks = d.raw("race_cards").count() // CARDS_A_TASK + 1
    return level_shifts(by_race(pages.repartition(tasks, *RK), race_series, SERIES_SCHEMA))
