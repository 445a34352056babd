"""Odds rows that were delivered more than once.

Odds arrive in pages: all combinations of one bet type, as polled and received at one moment.  A
repeated row therefore lies in a page that has some combination twice.  Such pages are rare, and
counting a page's combinations needs only a few numbers for each page.  So only the rows of pages
with a repeat are compared with each other; all others pass in the order in which they arrived,
without being moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored as store
from .schemas import RACE_KEY

# Up to this many pages with repeats are sent to all tasks; more are joined by a shuffle.
BROADCAST_PAGES = 2_000_000

POLL = (*RACE_KEY, "bet_type", "taken_at")
PAGE = (*POLL, "received_at")


def _page(key: Sequence[str] = PAGE) -> Column:
    """A hash that tells pages apart.

    Two pages that share one are taken for a page with repeats, whose rows are then compared in full.
    """
    return F.xxhash64(*key)


def _slot() -> Column:
    """A number below 216 for each combination: different ones for all combinations of up to three of six boats."""
    boats = [F.ascii(F.substring("combination", at, 1)) % 6 for at in (1, 3, 5)]
    return F.coalesce(boats[0] * 36 + boats[1] * 6 + boats[2], F.lit(0))


def pages_with_repeats(rows: DataFrame, key: Sequence[str] = PAGE) -> DataFrame:
    """(page): the pages that may have a row twice; a page with more rows than different slots."""
    slots = rows.select(_page(key).alias("page"), _slot().alias("slot"))
    bit = F.expr("shiftleft(1L, slot % 64)")
    words = [F.bit_or(F.when(F.floor(F.col("slot") / 64) == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(4)]
    pages = slots.groupBy("page").agg(F.count(F.lit(1)).alias("rows"), *[w.alias(f"w{i}") for i, w in enumerate(words)])
    return pages.filter(F.col("rows") > sum(F.bit_count(f"w{i}") for i in range(4))).select("page")


def _repeated_pages(rows: DataFrame, key: Sequence[str] = PAGE) -> DataFrame:
    """The pages with repeats, found once and made ready for joins with the odds."""
    repeats = store(pages_with_repeats(rows, key), "repeated_pages")
    return F.broadcast(repeats) if repeats.count() <= BROADCAST_PAGES else repeats


def split_repeated_polls(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: polls that have each combination once, and those that may have one again.

    All rows of a poll are in the same part, whenever they were received.
    """
    repeats, same_poll = _repeated_pages(rows, POLL), _page(POLL) == F.col("page")
    return rows.join(repeats, same_poll, "left_anti"), rows.join(repeats, same_poll, "left_semi")


def distinct_odds(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The different rows of an odds feed, without those in ``known``, which has the same columns.

    Rows are compared in every column, and nulls equal each other.  Rows that had to be compared
    come together by race date.
    """
    every = rows if known is None else rows.unionByName(known)
    repeats = _repeated_pages(every)
    same_page = _page() == F.col("page")
    once = rows.join(repeats, same_page, "left_anti")
    again = rows.join(repeats, same_page, "left_semi").repartition("race_date").distinct()
    if known is not None:
        again = again.subtract(known.join(repeats, same_page, "left_semi")).repartition("race_date")
    return once.unionByName(again)
