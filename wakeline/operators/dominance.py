"""Rows that no other row beats on all measures."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks run functions of this module; ship them along, so that executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 4096
FAN_IN = 8


def undominated_rows(points: np.ndarray) -> np.ndarray:
    """Numbers of the rows of ``points`` that no other dominates; more is better in every column."""
    order = np.lexsort(-points.T[::-1])        # a row can only be dominated by one before it
    front: list[int] = []
    best = np.zeros((0, points.shape[1]))
    for i in order:
        p = points[i]
        if not ((best >= p).all(axis=1) & (best > p).any(axis=1)).any():
            front.append(i)
            best = points[front]
    return np.sort(np.array(front, dtype=np.int64))


def undominated(df: DataFrame, more: Sequence[str], less: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` that no other beats on some measure while being as good on all.

    More is better in the columns ``more`` and less in ``less``.  Equal rows don't beat each other.
    Rows with a missing measure are left out.
    Each task keeps only its own undominated rows; these meet, ``FAN_IN`` tasks in
    one, until one task has seen all that are left.
    """
    measures = [F.col(c).cast("double") for c in more] + [-F.col(c).cast("double") for c in less]
    names = df.columns
    rows = df.dropna(subset=[*more, *less]).withColumn("__measures", F.array(*measures))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_ROWS):
                part = pa.Table.from_batches([batch.slice(begin, BLOCK_ROWS)])
                kept = part if kept is None else pa.concat_tables([kept, part])
                flat = kept["__measures"].combine_chunks().flatten().to_numpy()
                kept = kept.take(pa.array(undominated_rows(flat.reshape(len(kept), -1))))
        if kept is not None:
            yield from kept.to_batches()

    parts = df.sparkSession.sparkContext.defaultParallelism * FAN_IN
    rows = rows.mapInArrow(run, rows.schema)
    while parts > 1:
        parts = -(-parts // FAN_IN)
        rows = rows.repartition(parts).mapInArrow(run, rows.schema)
    return rows.select(*names)
