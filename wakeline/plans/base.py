"""Clean views of the raw feeds shared by the jobs.

Each feed arrives with repeats and several fetches per race; these views
apply the house rules once:

* results, payouts, exhibitions: exactly repeated rows count once;
* race cards: the latest fetch per race wins;
* card entries: the latest fetch per race and lane wins (replacements);
* exhibitions: the latest publication per race and lane;
* race reports: the highest revision, then the latest publication.

Every view is a lazy DataFrame; Catalyst prunes the columns a job does not
use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import latest_by
from ..sources import RACE_KEY, read_table

RK = list(RACE_KEY)
RLK = RK + ["lane"]

# Up to this many race cards, a row of each race is sent to all tasks: about 30 years of racing.
BROADCAST_CARDS = 2_000_000


class RaceData:
    """Lazy access to one data root's feeds and their clean views."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # -- results ---------------------------------------------------------
    def results(self) -> DataFrame:
        """race_results with identical repeated rows once."""
        return self.raw("race_results").distinct()

    def starts(self) -> DataFrame:
        """Distinct result rows of boats that started (not K0/K1), with points."""
        r = self.results()
        return (r.filter(R.is_start())
                 .withColumn("place", R.place())
                 .withColumn("points", R.points()))

    # -- cards -----------------------------------------------------------
    def cards(self) -> DataFrame:
        """One race_cards row per race: latest fetch, then greatest title and name."""
        c = self.raw("race_cards")
        return latest_by(c, RK, ["fetched_at", "series_title", "race_name"])

    def deadlines(self) -> DataFrame:
        """Deadline of each race from its latest card, reading only the columns needed."""
        c = self.raw("race_cards")
        return latest_by(c, RK, ["fetched_at", "series_title", "race_name"], ["deadline_at"])

    def entries(self) -> DataFrame:
        """One card_entries row per race and lane: latest fetch, then greatest racer_id."""
        e = self.raw("card_entries")
        return latest_by(e, RLK, ["fetched_at", "racer_id"])

    # -- exhibitions -----------------------------------------------------
    def exhibitions(self) -> DataFrame:
        """One exhibition row per race and lane: the latest publication."""
        x = self.raw("exhibitions")
        return latest_by(x, RLK, ["published_at"])

    # -- reports ---------------------------------------------------------
    def reports(self) -> DataFrame:
        """One race report per race: highest revision, then latest publication."""
        r = self.raw("race_reports")
        return latest_by(r, RK, ["revision", "published_at"])

    # -- payouts ---------------------------------------------------------
    def payouts(self) -> DataFrame:
        """Distinct payouts with bet_type trimmed and lower-cased, combination trimmed."""
        p = self.raw("payouts").distinct()
        return (p.withColumn("bet_type", R.bet_type())
                 .withColumn("combination", F.trim("combination")))

    # -- odds --------------------------------------------------------------
    def odds(self) -> DataFrame:
        return self.raw("odds_snaps")

    def odds_with_deadline(self) -> DataFrame:
        """Odds snapshots of races that have a card, with that race's deadline."""
        return self.odds().join(self.beside_odds(self.deadlines()), RK, "inner")

    def beside_odds(self, races: DataFrame) -> DataFrame:
        """``races``, one row per race with a card, made ready for a join with the odds.

        A race has thousands of odds rows, so its one row is sent to every task and the odds
        stay where they are.  Only a very long history of races is joined by a shuffle.
        """
        return F.broadcast(races) if self.raw("race_cards").count() <= BROADCAST_CARDS else races


def data(spark: SparkSession, root: str) -> RaceData:
    return RaceData(spark, root)
