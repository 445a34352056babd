"""The betting market: ticket settlement, pool probabilities and how completely odds were polled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import racing as R
from ..operators.core import latest_by, share
from ..sources.pages import distinct_odds
from .base import RK, RaceData

COMBO = RK + ["bet_type", "combination"]
LATE_PAGE_SECONDS = 600


def race_deadlines(d: RaceData) -> DataFrame:
    """Each race's deadline from its latest card; the latest deadline if cards tie."""
    return latest_by(d.raw("race_cards"), RK, ["fetched_at"], ["deadline_at"])


def bet_settlement(spark: SparkSession, root: str) -> DataFrame:
    """A 100-yen ticket on every combination offered: won, lost, refunded or still open.

    What a race refunds (its report's lanes, or the boats that started early,
    late or not at all) is first brought into one row per race, so that the
    many combinations are joined by race once and then with their payouts.
    """
    d = RaceData(spark, root)
    offered = (d.odds().select(*RK, R.bet_type().alias("bet_type"), F.trim("combination").alias("combination"))
                .distinct())
    paid = d.payouts().groupBy(*COMBO).agg(F.max("payout_yen").alias("payout_yen"))
    pools = paid.groupBy(*RK).agg(F.collect_set("bet_type").alias("paid_pools"))
    scratched = (d.raw("race_results").filter(R.finish_code().isin("F", "L", *R.ABSENT))
                  .groupBy(*RK).agg(F.collect_set("lane").alias("scratched")))
    report = latest_by(d.raw("race_reports"), RK, ["revision", "published_at", F.col("refund_lanes").isNotNull()],
                       ["status", "refund_lanes"])
    races = (report.join(scratched, RK, "left").join(pools, RK, "left")
                   .select(*RK, "status", "paid_pools",
                           F.coalesce("refund_lanes", "scratched").cast("array<string>").alias("refunded")))
    refunded = (F.col("status").isin("cancelled", "void")
                | F.coalesce(F.arrays_overlap(F.split("combination", "[-=]"), "refunded"), F.lit(False))
                | ~F.coalesce(F.array_contains("paid_pools", F.col("bet_type")), F.lit(False)))
    outcome = (F.when(F.col("payout_yen").isNotNull(), "won").when(F.col("status").isNull(), "open")
                .when(refunded, "refunded").otherwise("lost"))
    returned = (F.when(F.col("outcome") == "won", F.col("payout_yen")).when(F.col("outcome") == "refunded", 100)
                 .when(F.col("outcome") == "lost", 0).cast("long"))
    return (offered.join(races, RK, "left").join(paid, COMBO, "left")
                   .withColumn("outcome", outcome)
                   .select(*COMBO, "outcome", returned.alias("returned_yen")))


BET_SETTLEMENT_SQL = """
with offered as (select distinct race_date, venue_id, race_no, lower(trim(bet_type)) bet_type,
                        trim(combination) combination from odds_snaps),
paid as (select race_date, venue_id, race_no, lower(trim(bet_type)) bet_type, trim(combination) combination,
                max(payout_yen) yen from payouts group by all),
report as (select * from race_reports
           qualify row_number() over (partition by race_date, venue_id, race_no
                     order by revision desc, published_at desc, refund_lanes is null) = 1),
refund as (select race_date, venue_id, race_no, unnest(refund_lanes) lane from report
           union
           select r.race_date, r.venue_id, r.race_no, r.lane
           from race_results r join report p using (race_date, venue_id, race_no)
           where p.refund_lanes is null and trim(r.finish) in ('F', 'L', 'K0', 'K1')),
settled as (
  select o.*, p.yen,
    case when p.yen is not null then 'won'
         when r.status is null then 'open'
         when r.status in ('cancelled', 'void')
           or exists (select 1 from refund f where f.race_date = o.race_date and f.venue_id = o.venue_id
                      and f.race_no = o.race_no and contains(o.combination, f.lane::varchar))
           or not exists (select 1 from paid q where q.race_date = o.race_date and q.venue_id = o.venue_id
                          and q.race_no = o.race_no and q.bet_type = o.bet_type) then 'refunded'
         else 'lost' end outcome
  from offered o left join paid p using (race_date, venue_id, race_no, bet_type, combination)
       left join report r using (race_date, venue_id, race_no))
select race_date, venue_id, race_no, bet_type, combination, outcome,
       case outcome when 'won' then yen when 'refunded' then 100 when 'lost' then 0 end returned_yen
from settled
"""


def market_finish_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Each boat's chance of finishing first, second and third, as the trifecta pool prices it.

    ``ratio`` compares the chance of winning with the win pool's.  After the
    odds at the deadline are chosen, one aggregate per race adds up all pools.
    """
    d = RaceData(spark, root)
    odds = (d.odds().filter(F.col("bet_type").isin("win", "trifecta"))
             .join(race_deadlines(d), RK).filter(F.col("taken_at") <= F.col("deadline_at")))
    priced = latest_by(odds, COMBO, ["taken_at", "received_at"], ["odds"]).filter("odds > 0")
    lanes = F.split("combination", "-")

    def weight(bet_type: str, place: int | None = None, lane: int | None = None) -> Column:
        chosen = F.col("bet_type") == bet_type
        if place is not None:
            chosen &= F.get(lanes, F.lit(place)) == str(lane)
        return F.sum(F.when(chosen, 1 / F.col("odds")))

    boats = [F.struct(F.lit(lane).alias("lane"), *[weight("trifecta", p, lane).alias(f"w{p}") for p in range(3)],
                      weight("win", 0, lane).alias("win")) for lane in range(1, 7)]
    races = (priced.groupBy(*RK)
                   .agg(weight("trifecta").alias("trifectas"), weight("win").alias("wins"), F.array(*boats).alias("boats"))
                   .filter("trifectas is not null")
                   .select(*RK, "trifectas", "wins", F.inline("boats")))
    chances = [F.coalesce(F.col(f"w{p}") / F.col("trifectas"), F.lit(0.0)).alias(name)
               for p, name in enumerate(["p_first", "p_second", "p_third"])]
    return (races.select(*RK, "lane", *chances, (F.col("win") / F.col("wins")).alias("p_win"))
                 .withColumn("ratio", F.col("p_first") / F.col("p_win")))


MARKET_FINISH_PROBABILITIES_SQL = """
with deadline as (select * from race_cards
                  qualify row_number() over (partition by race_date, venue_id, race_no
                            order by fetched_at desc, deadline_at desc) = 1),
chosen as (select o.* from odds_snaps o join deadline c using (race_date, venue_id, race_no)
           where o.taken_at <= c.deadline_at and o.bet_type in ('win', 'trifecta')
           qualify row_number() over (partition by o.race_date, o.venue_id, o.race_no, o.bet_type, o.combination
                     order by o.taken_at desc, o.received_at desc, o.odds desc nulls last) = 1),
p as (select race_date, venue_id, race_no, bet_type, string_split(combination, '-') lanes,
             (1 / odds) / sum(1 / odds) over (partition by race_date, venue_id, race_no, bet_type) p
      from chosen where odds > 0),
races as (select distinct race_date, venue_id, race_no from p where bet_type = 'trifecta'),
boats as (select r.*, b.lane::int lane from races r, range(1, 7) b(lane)),
sums as (
  select b.race_date, b.venue_id, b.race_no, b.lane,
         coalesce(sum(p) filter (bet_type = 'trifecta' and lanes[1] = lane::varchar), 0) p_first,
         coalesce(sum(p) filter (bet_type = 'trifecta' and lanes[2] = lane::varchar), 0) p_second,
         coalesce(sum(p) filter (bet_type = 'trifecta' and lanes[3] = lane::varchar), 0) p_third,
         sum(p) filter (bet_type = 'win' and lanes[1] = lane::varchar) p_win
  from boats b join p using (race_date, venue_id, race_no) group by all)
select *, p_first / p_win ratio from sums
"""


def _page() -> Column:
    """The page of the odds site that a row came on; null for unknown bet types."""
    bet_type = R.bet_type()
    return (F.when(bet_type.isin("win", "place"), "win").when(bet_type.isin("exacta", "quinella"), "exacta")
             .when(bet_type.isin("wide", "trifecta", "trio"), bet_type))


def venue_day_odds_volume(spark: SparkSession, root: str) -> DataFrame:
    """Odds snapshots received, planned polls missed and late pages, per venue and date.

    Rows are reduced to pages, then to one row per race that holds its poll
    times (a few dozen), which are compared with the polling plan there.
    """
    d = RaceData(spark, root)
    late = R.seconds_between("taken_at", "received_at") > LATE_PAGE_SECONDS
    pages = (distinct_odds(d.odds()).withColumn("page", _page())
              .groupBy(*RK, "taken_at", "received_at", "page").agg(F.count(F.lit(1)).alias("n")))
    received = pages.groupBy(*RK).agg(
        F.sum("n").alias("snapshots"), F.count("page").alias("pages"),
        F.count(F.when(late, F.col("page"))).alias("late_pages"), F.collect_set("taken_at").alias("polls"))
    plan = d.raw("poll_schedule").agg(F.collect_list(F.struct("minutes_before", "slot_seconds"))).scalar()
    races = race_deadlines(d).withColumn("plan", plan).join(received, RK, "full")
    seconds_left = F.transform("polls", lambda t: R.seconds_between(t, "deadline_at"))
    missed = F.filter("plan", lambda slot: ~F.exists("seconds_left", lambda s: (
        (s <= slot["minutes_before"] * 60) & (s > slot["minutes_before"] * 60 - slot["slot_seconds"]))))
    no_polls = F.array().cast("array<double>")
    counted = (races.withColumn("seconds_left", F.coalesce(seconds_left, no_polls))
                    .withColumn("polls_expected", F.when(F.col("plan").isNotNull(), F.size("plan")))
                    .withColumn("polls_missed", F.when(F.col("plan").isNotNull(), F.size(missed))))
    sums = ["snapshots", "pages", "late_pages", "polls_expected", "polls_missed"]
    days = counted.groupBy("race_date", "venue_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums])
    return days.select("race_date", "venue_id", "snapshots", "pages", "late_pages",
                       share("late_pages", "pages").alias("late_page_share"), "polls_expected", "polls_missed")


VENUE_DAY_ODDS_VOLUME_SQL = """
with o as (select distinct * from odds_snaps),
pages as (select distinct race_date, venue_id, race_no, taken_at, received_at,
                 case when lower(trim(bet_type)) in ('win', 'place') then 'win'
                      when lower(trim(bet_type)) in ('exacta', 'quinella') then 'exacta'
                      else lower(trim(bet_type)) end page
          from o where lower(trim(bet_type)) in ('win', 'place', 'exacta', 'quinella', 'wide', 'trifecta', 'trio')),
deadline as (select * from race_cards
             qualify row_number() over (partition by race_date, venue_id, race_no
                       order by fetched_at desc, deadline_at desc) = 1),
slots as (select c.race_date, c.venue_id, c.race_no, c.deadline_at - to_minutes(s.minutes_before) starts,
                 s.slot_seconds from deadline c, poll_schedule s),
missed as (select race_date, venue_id, count(*) expected,
                  count(*) filter (not exists (
                    select 1 from o where o.race_date = s.race_date and o.venue_id = s.venue_id
                    and o.race_no = s.race_no and o.taken_at >= s.starts
                    and o.taken_at < s.starts + to_seconds(s.slot_seconds))) missed
           from slots s group by all),
volume as (select race_date, venue_id, count(*) snapshots from o group by all),
late as (select race_date, venue_id, count(*) pages,
                count(*) filter (epoch_us(received_at - taken_at) > 600e6) late_pages from pages group by all),
days as (select race_date, venue_id from o union select race_date, venue_id from race_cards)
select race_date, venue_id, coalesce(snapshots, 0) snapshots, coalesce(pages, 0) pages,
       coalesce(late_pages, 0) late_pages, late_pages / pages late_page_share,
       coalesce(expected, 0) polls_expected, coalesce(missed, 0) polls_missed
from days left join volume using (race_date, venue_id) left join late using (race_date, venue_id)
     left join missed using (race_date, venue_id)
"""
