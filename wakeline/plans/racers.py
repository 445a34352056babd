"""Racer records: per-term and career statistics, form, streaks and the handbook.

Per-racer windows (recent form, streaks, stints) partition by racer.  A
racer's starts are bounded by the racing calendar (a few hundred a year),
not by the size of the data set, so each window partition stays small while
the number of partitions grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import racing as R
from ..functions.text import canonical_name
from ..operators.core import islands, latest_by, share, top_k_with_ties
from ..session import materialize, work_dir
from ..sources.upsert import table_exists
from .base import RK, RaceData
from .loading import reduce_racer_terms


def _term_counts(results: DataFrame, keys: list[str]) -> DataFrame:
    f = R.finish_code()
    placed = f.isin(R.PLACES) | f.isin(R.DISQUALIFIED)
    st = R.plain_start_seconds("start_timing")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (results.groupBy(*keys)
                   .agg(n(R.is_start()).alias("starts"),
                        n(f == "01").alias("wins"),
                        n(f.isin("01", "02")).alias("top_two"),
                        n(f.isin("01", "02", "03")).alias("top_three"),
                        F.sum(R.points()).cast("long").alias("points"),
                        F.avg(F.when(placed, st)).alias("avg_start"),
                        n(f == "F").alias("flying"),
                        n(f == "L").alias("late"))
                   .withColumn("points_rate", share("points", "starts")))


def racer_term_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each racer's record per half-year term computed from the results."""
    r = RaceData(spark, root).results().withColumn("term", R.term_of_date())
    t = _term_counts(r, ["racer_id", "term"])
    return t.select("racer_id", "term", "starts", "wins", "top_two", "top_three", "points",
                    "points_rate", "avg_start", "flying", "late")


RACER_TERM_PERFORMANCE_SQL = """
with r as (select distinct * from race_results),
x as (select racer_id, year(race_date)::varchar || case when month(race_date) <= 6 then 'H1' else 'H2' end term,
             trim(finish) f,
             case when regexp_matches(trim(start_timing), '^[0-9]*\\.[0-9]+$') then trim(start_timing)::double end st
      from r)
select racer_id, term,
  sum(case when f not in ('K0','K1') then 1 else 0 end)::bigint starts,
  sum(case when f = '01' then 1 else 0 end)::bigint wins,
  sum(case when f in ('01','02') then 1 else 0 end)::bigint top_two,
  sum(case when f in ('01','02','03') then 1 else 0 end)::bigint top_three,
  sum(case f when '01' then 10 when '02' then 8 when '03' then 6 when '04' then 4 when '05' then 2 when '06' then 1 else 0 end)::bigint points,
  sum(case f when '01' then 10 when '02' then 8 when '03' then 6 when '04' then 4 when '05' then 2 when '06' then 1 else 0 end)
    / nullif(sum(case when f not in ('K0','K1') then 1 else 0 end), 0) points_rate,
  avg(case when f in ('01','02','03','04','05','06','S0','S1','S2') then st end) avg_start,
  sum(case when f = 'F' then 1 else 0 end)::bigint flying,
  sum(case when f = 'L' then 1 else 0 end)::bigint late
from x group by 1, 2
"""


def latest_handbook_row(d: RaceData) -> DataFrame:
    """Each racer's handbook row with the latest term, then latest publication."""
    t = d.raw("racer_terms").filter(R.is_valid_term()).withColumn("term", R.clean_term())
    return latest_by(t, ["racer_id"], ["term", "published_on"], ["racer_name", "racer_class"])


def racer_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each racer's whole record: first and last race, starts, wins, points rate, venues."""
    d = RaceData(spark, root)
    r = d.results()
    st = R.is_start()
    career = (r.groupBy("racer_id")
               .agg(F.min("race_date").alias("first_race"), F.max("race_date").alias("last_race"),
                    F.sum(F.when(st, 1).otherwise(0)).cast("long").alias("starts"),
                    F.sum(F.when(R.is_win(), 1).otherwise(0)).cast("long").alias("wins"),
                    F.sum(R.points()).cast("long").alias("__pts"),
                    F.count_distinct(F.when(st, F.col("venue_id"))).alias("venues"))
               .withColumn("points_rate", share("__pts", "starts")))
    hb = latest_handbook_row(d).select(
        "racer_id", canonical_name("racer_name").alias("canonical_name"),
        F.col("racer_class").alias("class_now"))
    return (career.join(hb, "racer_id", "left")
                  .select("racer_id", "canonical_name", "class_now", "first_race", "last_race",
                          "starts", "wins", "points_rate", "venues"))


def racer_course_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per racer and course actually taken: starts, wins, top-two and shares."""
    r = RaceData(spark, root).results().filter(F.col("course").isNotNull())
    return (r.groupBy("racer_id", "course")
             .agg(F.sum(F.when(R.is_start(), 1).otherwise(0)).cast("long").alias("starts"),
                  F.sum(F.when(R.is_win(), 1).otherwise(0)).cast("long").alias("wins"),
                  F.sum(F.when(R.is_top_two(), 1).otherwise(0)).cast("long").alias("top_two"))
             .withColumn("win_share", share("wins", "starts"))
             .withColumn("top_two_share", share("top_two", "starts")))


RACER_COURSE_STATS_SQL = """
with r as (select distinct * from race_results where course is not null),
g as (select racer_id, course,
        sum(case when trim(finish) not in ('K0','K1') then 1 else 0 end)::bigint starts,
        sum(case when trim(finish) = '01' then 1 else 0 end)::bigint wins,
        sum(case when trim(finish) in ('01','02') then 1 else 0 end)::bigint top_two
      from r group by all)
select *, wins / nullif(starts, 0) win_share, top_two / nullif(starts, 0) top_two_share from g
"""


def racer_flying_record(spark: SparkSession, root: str) -> DataFrame:
    """Flying starts per racer and term, with the date of the second one."""
    r = RaceData(spark, root).results().filter(R.finish_code() == "F")
    g = (r.withColumn("term", R.term_of_date())
          .groupBy("racer_id", "term")
          .agg(F.count(F.lit(1)).alias("flying_count"),
               F.array_sort(F.collect_list("race_date")).alias("flying_dates")))
    return g.withColumn("second_flying_date",
                        F.when(F.size("flying_dates") >= 2, F.col("flying_dates")[1]))


def racer_venue_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Each racer's points rate per venue against the same racer's rate everywhere."""
    s = RaceData(spark, root).starts()
    per = (s.groupBy("racer_id", "venue_id")
            .agg(F.count(F.lit(1)).alias("starts"), F.sum("points").alias("__p")))
    w = Window.partitionBy("racer_id")
    return (per.withColumn("points_rate", F.col("__p") / F.col("starts"))
               .withColumn("overall_rate", F.sum("__p").over(w) / F.sum("starts").over(w))
               .withColumn("delta", F.col("points_rate") - F.col("overall_rate"))
               .select("racer_id", "venue_id", "starts", "points_rate", "overall_rate", "delta"))


RACER_VENUE_AFFINITY_SQL = """
with r as (select distinct * from race_results),
s as (select racer_id, venue_id,
        case trim(finish) when '01' then 10 when '02' then 8 when '03' then 6 when '04' then 4
             when '05' then 2 when '06' then 1 else 0 end p
      from r where trim(finish) not in ('K0','K1')),
g as (select racer_id, venue_id, count(*) starts, sum(p) pts from s group by all)
select racer_id, venue_id, starts, pts / starts points_rate,
       sum(pts) over (partition by racer_id) / sum(starts) over (partition by racer_id) overall_rate,
       pts / starts - sum(pts) over (partition by racer_id) / sum(starts) over (partition by racer_id) delta
from g
"""


def racer_recent_form(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """For each start, the racer's mean points over the previous ten starts.

    Starts are ordered by (race_date, race_no).  Running point totals give
    the sum of any run of earlier starts; rows sharing a (race_date,
    race_no) with the current one are never its predecessors.
    """
    s = RaceData(spark, root).starts()
    order = ["race_date", "race_no", "venue_id", "lane"]
    w = Window.partitionBy("racer_id").orderBy(*order)
    ranked = (s.withColumn("__rn", F.row_number().over(w))
               .withColumn("__cum", F.sum("points").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("__c1", F.lag("__cum", 1, 0).over(w))
               .withColumn("__ck", F.lag("__cum", window + 1, 0).over(w)))
    peers = Window.partitionBy("racer_id", "race_date", "race_no").orderBy("__rn")
    first = (ranked.withColumn("__first_rn", F.first("__rn").over(peers))
                   .withColumn("__a", F.first("__c1").over(peers))
                   .withColumn("__b", F.first("__ck").over(peers)))
    prev = F.least(F.col("__first_rn") - 1, F.lit(window)).cast("int")
    return first.select("racer_id", "race_date", "venue_id", "race_no", "lane",
                        prev.alias("prev_starts"),
                        F.when(prev > 0, (F.col("__a") - F.col("__b")) / prev).alias("form_10"))


def racer_top_two_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each racer's longest run of consecutive starts finishing first or second."""
    s = RaceData(spark, root).results().filter(R.is_start())
    order = [F.col("race_date"), F.col("race_no"), F.col("venue_id"), F.col("lane")]
    top = R.is_top_two()
    runs = islands(s.withColumn("__top", top), ["racer_id"], order, ~F.col("__top"), "__run")
    per_run = (runs.filter("__top")
                   .groupBy("racer_id", "__run")
                   .agg(F.count(F.lit(1)).alias("__len"),
                        F.min("race_date").alias("streak_start"),
                        F.max("race_date").alias("streak_end")))
    best = (per_run.groupBy("racer_id")
                   .agg(F.min(F.struct((-F.col("__len")).alias("nl"), F.col("__run").alias("r"),
                                       "streak_start", "streak_end")).alias("__b")))
    racers = s.select("racer_id").distinct()
    out = racers.join(best, "racer_id", "left")
    return out.select("racer_id",
                      F.coalesce(-F.col("__b")["nl"], F.lit(0)).cast("int").alias("longest_streak"),
                      F.col("__b")["streak_start"].alias("streak_start"),
                      F.col("__b")["streak_end"].alias("streak_end"))


def racer_rest_gaps(spark: SparkSession, root: str, max_gap_days: int = 2) -> DataFrame:
    """Each racer's stints of race days and the rest days between them."""
    days = RaceData(spark, root).results().select("racer_id", "race_date").distinct()
    w = Window.partitionBy("racer_id").orderBy("race_date")
    gap = F.datediff(F.col("race_date"), F.lag("race_date").over(w))
    stints = islands(days, ["racer_id"], [F.col("race_date")],
                     gap.isNull() | (gap > max_gap_days), "stint_no")
    g = (stints.groupBy("racer_id", "stint_no")
               .agg(F.min("race_date").alias("stint_start"), F.max("race_date").alias("stint_end"),
                    F.count(F.lit(1)).cast("int").alias("race_days")))
    w2 = Window.partitionBy("racer_id").orderBy("stint_no")
    rest = F.datediff(F.col("stint_start"), F.lag("stint_end").over(w2)) - 1
    return g.withColumn("rest_days_before", rest.cast("int"))


def racer_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Meetings between every pair of racers and how often each finished ahead.

    Pairs come from a self-join on the race key; a race has at most six
    boats, so it yields at most fifteen pairs and the join never fans out
    beyond that.  Pair counts are then aggregated map-side.
    """
    s = (RaceData(spark, root).results().filter(R.is_start())
           .select(*RK, "racer_id", R.place().alias("place")))
    a = s.select(*RK, F.col("racer_id").alias("racer_a"), F.col("place").alias("pa"))
    b = s.select(*RK, F.col("racer_id").alias("racer_b"), F.col("place").alias("pb"))
    pairs = a.join(b, RK).filter(F.col("racer_a") < F.col("racer_b"))
    pa, pb = F.col("pa"), F.col("pb")
    a_ahead = pa.isNotNull() & (pb.isNull() | (pa < pb))
    b_ahead = pb.isNotNull() & (pa.isNull() | (pb < pa))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (pairs.groupBy("racer_a", "racer_b")
                 .agg(F.count(F.lit(1)).alias("meetings"), n(a_ahead).alias("a_ahead"),
                      n(b_ahead).alias("b_ahead"), n(~a_ahead & ~b_ahead).alias("neither")))


RACER_HEAD_TO_HEAD_SQL = """
with r as (select distinct * from race_results),
s as (select race_date, venue_id, race_no, racer_id,
             case when trim(finish) in ('01','02','03','04','05','06') then trim(finish)::int end p
      from r where trim(finish) not in ('K0','K1')),
j as (select a.racer_id racer_a, b.racer_id racer_b, a.p pa, b.p pb
      from s a join s b using (race_date, venue_id, race_no) where a.racer_id < b.racer_id),
k as (select *, pa is not null and (pb is null or pa < pb) aa, pb is not null and (pa is null or pb < pa) bb from j)
select racer_a, racer_b, count(*) meetings, sum(case when aa then 1 else 0 end)::bigint a_ahead,
       sum(case when bb then 1 else 0 end)::bigint b_ahead,
       sum(case when not aa and not bb then 1 else 0 end)::bigint neither
from k group by 1, 2
"""


def top_racers_by_branch(spark: SparkSession, root: str, min_starts: int = 30,
                         k: int = 10) -> DataFrame:
    """Top ten racers by points rate within each branch and term, ties included."""
    d = RaceData(spark, root)
    r = d.results().withColumn("term", R.term_of_date())
    perf = _term_counts(r, ["racer_id", "term"]).filter(F.col("starts") >= min_starts)
    t = d.raw("racer_terms").filter(R.is_valid_term()).withColumn("term", R.clean_term())
    branch = latest_by(t, ["racer_id", "term"], ["published_on"], ["branch"])
    j = perf.join(branch, ["racer_id", "term"])
    top = top_k_with_ties(j, ["term", "branch"], [F.col("points_rate").desc()], k, "branch_rank")
    return top.select("term", "branch", "racer_id", "starts", "points_rate", "branch_rank")


def racer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every raw spelling of each racer's name, grouped by canonical name."""
    d = RaceData(spark, root)
    hb = d.raw("racer_terms").select("racer_id", "racer_name",
                                     F.col("published_on").alias("seen"))
    cards = d.raw("card_entries").select("racer_id", "racer_name", F.col("race_date").alias("seen"))
    # Few spellings stand for many rows, so only the distinct ones are normalised.
    spellings = (hb.unionByName(cards).groupBy("racer_id", "racer_name")
                   .agg(F.min("seen").alias("first"), F.max("seen").alias("last"),
                        F.count(F.lit(1)).alias("n")))
    names = spellings.withColumn("canonical_name", canonical_name("racer_name"))
    return (names.groupBy("racer_id", "canonical_name")
                 .agg(F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
                      F.array_sort(F.collect_set("racer_name")).alias("raw_variants"),
                      F.sum("n").alias("n_rows")))


def published_rate_gap(spark: SparkSession, root: str) -> DataFrame:
    """Published term win rate against the points rate computed from the results."""
    d = RaceData(spark, root)
    t = d.raw("racer_terms").withColumn("term", R.clean_term())
    pub = latest_by(t, ["racer_id", "term"], ["published_on"], ["win_rate"])
    r = d.results().withColumn("term", R.term_of_date())
    comp = (r.groupBy("racer_id", "term")
             .agg(F.sum(F.when(R.is_start(), 1).otherwise(0)).cast("long").alias("starts"),
                  F.sum(R.points()).alias("__p"))
             .filter(F.col("starts") >= 1)
             .withColumn("computed_rate", F.col("__p") / F.col("starts")))
    j = comp.join(pub, ["racer_id", "term"])
    return j.select("racer_id", "term", F.col("win_rate").alias("published_rate"), "starts",
                    "computed_rate", (F.col("computed_rate") - F.col("win_rate")).alias("gap"))


def _rosters(d: RaceData) -> DataFrame:
    t = d.raw("racer_terms").filter(R.is_valid_term())
    return (t.select("racer_id", R.clean_term().alias("term")).distinct()
             .withColumn("ti", R.term_index()))


def racer_roster_changes(spark: SparkSession, root: str) -> DataFrame:
    """Racers joining, leaving and staying from one half-year term to the next."""
    ros = _rosters(RaceData(spark, root))
    cur = ros.select("racer_id", "ti", F.lit(1).alias("in_t"))
    prev = ros.select("racer_id", (F.col("ti") + 1).alias("ti"), F.lit(1).alias("in_p"))
    both = cur.join(prev, ["racer_id", "ti"], "full")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    g = (both.groupBy("ti")
             .agg(n(F.col("in_t").isNotNull() & F.col("in_p").isNull()).alias("joined"),
                  n(F.col("in_p").isNotNull() & F.col("in_t").isNull()).alias("left_count"),
                  n(F.col("in_t").isNotNull() & F.col("in_p").isNotNull()).alias("stayed"),
                  n(F.col("in_t").isNotNull()).alias("__t"),
                  n(F.col("in_p").isNotNull()).alias("__p")))
    return (g.filter((F.col("__t") > 0) & (F.col("__p") > 0))
             .select(R.term_of_index("ti").alias("term"), "joined", "left_count", "stayed"))


RACER_ROSTER_CHANGES_SQL = """
with r as (select distinct racer_id, trim(term) term from racer_terms
           where regexp_matches(trim(term), '^[0-9]{4}H[12]$')),
i as (select racer_id, term, substr(term, 1, 4)::int * 2 + substr(term, 6, 1)::int - 1 ti from r),
terms as (select distinct term, ti from i),
pairs as (select t.term, t.ti from terms t join terms p on p.ti = t.ti - 1)
select pairs.term,
  (select count(*) from i a where a.ti = pairs.ti and not exists (select 1 from i b where b.ti = pairs.ti - 1 and b.racer_id = a.racer_id)) joined,
  (select count(*) from i a where a.ti = pairs.ti - 1 and not exists (select 1 from i b where b.ti = pairs.ti and b.racer_id = a.racer_id)) left_count,
  (select count(*) from i a where a.ti = pairs.ti and exists (select 1 from i b where b.ti = pairs.ti - 1 and b.racer_id = a.racer_id)) stayed
from pairs
"""


def class_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How racers move between classes from one half-year term to the next."""
    d = RaceData(spark, root)
    t = (d.raw("racer_terms").filter(R.is_valid_term())
           .withColumn("term", R.clean_term())
           .withColumn("racer_class", F.upper(F.trim("racer_class"))))
    cls = latest_by(t, ["racer_id", "term"], ["published_on"], ["racer_class"])
    cls = cls.withColumn("ti", R.term_index())
    to = cls.select("racer_id", "ti", F.col("term"), F.col("racer_class").alias("to_class"))
    frm = cls.select("racer_id", (F.col("ti") + 1).alias("ti"),
                     F.col("racer_class").alias("from_class"))
    j = to.join(frm, ["racer_id", "ti"])
    g = j.groupBy("term", "from_class", "to_class").agg(F.count(F.lit(1)).alias("racers"))
    w = Window.partitionBy("term", "from_class")
    return g.withColumn("share", F.col("racers") / F.sum("racers").over(w))


def debut_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of racer cohorts by debut term across later terms."""
    ros = _rosters(RaceData(spark, root))
    debut = ros.groupBy("racer_id").agg(F.min("ti").alias("cohort_ti"))
    bounds = ros.agg(F.min("ti").alias("lo"), F.max("ti").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return ros.sparkSession.createDataFrame(
            [], "cohort string, offset_terms int, cohort_size bigint, active bigint, share double")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    cohorts = debut.filter(F.col("cohort_ti") > lo)
    sizes = cohorts.groupBy("cohort_ti").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("offset_terms",
                            F.explode(F.sequence(F.lit(0), F.lit(hi) - F.col("cohort_ti"))))
    active = (cohorts.join(ros, "racer_id")
                     .filter(F.col("ti") >= F.col("cohort_ti"))
                     .withColumn("offset_terms", (F.col("ti") - F.col("cohort_ti")).cast("int"))
                     .groupBy("cohort_ti", "offset_terms").agg(F.count(F.lit(1)).alias("active")))
    out = grid.join(active, ["cohort_ti", "offset_terms"], "left")
    return out.select(R.term_of_index("cohort_ti").alias("cohort"),
                      F.col("offset_terms").cast("int").alias("offset_terms"), "cohort_size",
                      F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                      (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("share"))


# -- slowly changing racer dimension -------------------------------------------

SCD_COLUMNS = ["racer_id", "version", "racer_name", "branch", "racer_class", "valid_from",
               "valid_to", "is_current"]


def racer_versions(terms: DataFrame) -> DataFrame:
    """Versions from reduced handbook rows: a new one whenever name, branch or class changes."""
    t = terms.select("racer_id", "term", "term_start", "racer_name", "branch", "racer_class")
    w = Window.partitionBy("racer_id").orderBy("term_start")
    attrs = F.struct("racer_name", "branch", "racer_class")
    changed = F.lag(attrs).over(w).isNull() | ~F.lag(attrs).over(w).eqNullSafe(attrs)
    v = islands(t, ["racer_id"], [F.col("term_start")], changed, "version")
    g = (v.groupBy("racer_id", "version")
          .agg(F.min("term_start").alias("valid_from"),
               F.first("racer_name").alias("racer_name"),
               F.first("branch").alias("branch"),
               F.first("racer_class").alias("racer_class")))
    w2 = Window.partitionBy("racer_id").orderBy("version")
    nxt = F.lead("valid_from").over(w2)
    return (g.withColumn("valid_to", nxt)
             .withColumn("is_current", nxt.isNull())
             .select(*SCD_COLUMNS))


SCD_SCHEMA = ("racer_id bigint, version int, racer_name string, branch string, racer_class string, "
              "valid_from date, valid_to date, is_current boolean")


def racer_history_scd(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Slowly changing racer dimension: one version per stretch of unchanged attributes.

    ``folder`` holds the dimension as it stood after each merge, under
    ``upto=<last term>``.  Only handbook terms after the last one are merged.
    """
    folder = folder or work_dir(spark, "racer_history")
    history = (spark.read.schema(f"{SCD_SCHEMA}, upto string").parquet(folder) if table_exists(spark, folder)
               else spark.createDataFrame([], f"{SCD_SCHEMA}, upto string"))
    done = history.agg(F.max("upto")).first()[0]
    terms = reduce_racer_terms(RaceData(spark, root).raw("racer_terms"))
    dimension = history.filter(F.col("upto") == F.lit(done)).select(*SCD_COLUMNS)
    new = terms if done is None else terms.filter(F.col("term") > done)
    newest = new.agg(F.max("term")).first()[0]
    if newest is None:
        return dimension
    merged = racer_versions(new) if done is None else merge_racer_terms(dimension, new)
    merged.write.mode("overwrite").parquet(f"{folder}/upto={newest}")
    return spark.read.schema(SCD_SCHEMA).parquet(f"{folder}/upto={newest}")


def merge_racer_terms(dimension: DataFrame, new_terms: DataFrame) -> DataFrame:
    """Merge newly published handbook terms into an existing dimension.

    ``new_terms`` are reduced handbook rows for terms later than any already
    merged.  Closed versions are returned untouched.  Each racer's current
    version is replayed as the first point of its history, so new terms with
    the same attributes extend it, a change closes it (``valid_to`` set,
    ``is_current`` false) and opens the next version number.
    """
    closed = dimension.filter(~F.col("is_current")).select(*SCD_COLUMNS)
    current = dimension.filter("is_current")
    seed = current.select("racer_id", F.lit("").alias("term"),
                          F.col("valid_from").alias("term_start"),
                          "racer_name", "branch", "racer_class")
    rows = new_terms.select("racer_id", "term", "term_start", "racer_name", "branch",
                            "racer_class")
    versions = racer_versions(seed.unionByName(rows))
    offset = current.select("racer_id", (F.col("version") - 1).alias("__off"))
    renumbered = (versions.join(offset, "racer_id", "left")
                          .withColumn("version",
                                      (F.col("version") + F.coalesce("__off", F.lit(0))).cast("int"))
                          .select(*SCD_COLUMNS))
    return closed.unionByName(renumbered)


def approx_distinct_racers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct racers per venue and year (HyperLogLog++).

    Each task keeps a fixed-size sketch per group and sketches merge in the
    shuffle, so a venue holding a third of all rows needs no more memory
    than any other; the relative standard deviation is ``rsd``.
    """
    r = RaceData(spark, root).raw("race_results")
    return (r.groupBy("venue_id", F.year("race_date").alias("year"))
             .agg(F.approx_count_distinct("racer_id", rsd).alias("racers_est")))


_TERM_OF_DATE_SQL = ("year(race_date)::varchar || case when month(race_date) <= 6 "
                     "then 'H1' else 'H2' end")
_POINTS_SQL = ("case trim(finish) when '01' then 10 when '02' then 8 when '03' then 6 "
               "when '04' then 4 when '05' then 2 when '06' then 1 else 0 end")

RACER_FLYING_RECORD_SQL = """
with r as (select distinct * from race_results),
f as (select racer_id, """ + _TERM_OF_DATE_SQL + """ term, race_date from r where trim(finish) = 'F')
select racer_id, term, count(*) flying_count, list(race_date order by race_date) flying_dates,
       case when count(*) >= 2 then list(race_date order by race_date)[2] end second_flying_date
from f group by 1, 2
"""

RACER_REST_GAPS_SQL = """
with d as (select distinct racer_id, race_date from race_results),
g as (select *, race_date - lag(race_date) over (partition by racer_id order by race_date) gap from d),
s as (select *, sum(case when gap is null or gap > 2 then 1 else 0 end)
                  over (partition by racer_id order by race_date rows unbounded preceding) stint_no from g),
t as (select racer_id, stint_no::int stint_no, min(race_date) stint_start, max(race_date) stint_end,
             count(*)::int race_days from s group by 1, 2)
select *, (stint_start - lag(stint_end) over (partition by racer_id order by stint_no) - 1)::int
       rest_days_before from t
"""

RACER_TOP_TWO_STREAKS_SQL = """
with r as (select distinct * from race_results where trim(finish) not in ('K0','K1')),
o as (select racer_id, race_date, trim(finish) in ('01','02') top,
             sum(case when trim(finish) in ('01','02') then 0 else 1 end)
               over (partition by racer_id order by race_date, race_no, venue_id, lane
                     rows unbounded preceding) run
      from r),
runs as (select racer_id, run, count(*) len, min(race_date) s, max(race_date) e from o where top
         group by 1, 2),
best as (select racer_id, arg_min(struct_pack(len := len, s := s, e := e), (-len, run)) b
         from runs group by 1)
select p.racer_id, coalesce(b.b.len, 0)::int longest_streak, b.b.s streak_start, b.b.e streak_end
from (select distinct racer_id from r) p left join best b using (racer_id)
"""

RACER_RECENT_FORM_SQL = """
with r as (select distinct * from race_results),
s as (select racer_id, race_date, venue_id, race_no, lane, """ + _POINTS_SQL + """ pts,
             row_number() over (partition by racer_id order by race_date, race_no, venue_id, lane) rn
      from r where trim(finish) not in ('K0','K1')),
f as (select *, min(rn) over (partition by racer_id, race_date, race_no) first_rn from s)
select a.racer_id, a.race_date, a.venue_id, a.race_no, a.lane,
       least(a.first_rn - 1, 10)::int prev_starts,
       (select avg(b.pts) from s b where b.racer_id = a.racer_id and b.rn < a.first_rn
          and b.rn >= a.first_rn - 10) form_10
from f a
"""

PUBLISHED_RATE_GAP_SQL = """
with t as (select *, trim(term) tt, row_number() over (partition by racer_id, trim(term)
              order by published_on desc, win_rate desc nulls last) rn from racer_terms),
p as (select racer_id, tt term, win_rate from t where rn = 1),
r as (select distinct * from race_results),
c as (select racer_id, """ + _TERM_OF_DATE_SQL + """ term,
             sum(case when trim(finish) not in ('K0','K1') then 1 else 0 end) starts,
             sum(""" + _POINTS_SQL + """) pts from r group by 1, 2)
select c.racer_id, c.term, p.win_rate published_rate, c.starts::bigint starts,
       c.pts / c.starts computed_rate, c.pts / c.starts - p.win_rate gap
from c join p using (racer_id, term) where c.starts >= 1
"""

CLASS_TRANSITIONS_SQL = """
with t as (select racer_id, trim(term) term, upper(trim(racer_class)) cls, published_on
           from racer_terms where regexp_matches(trim(term), '^[0-9]{4}H[12]$')),
b as (select racer_id, term, arg_max(cls, (published_on, cls)) cls,
             substr(term, 1, 4)::int * 2 + substr(term, 6, 1)::int - 1 ti from t group by 1, 2),
j as (select cur.term, prev.cls from_class, cur.cls to_class
      from b cur join b prev on prev.racer_id = cur.racer_id and prev.ti = cur.ti - 1),
g as (select term, from_class, to_class, count(*) racers from j group by all)
select *, racers / sum(racers) over (partition by term, from_class) share from g
"""

DEBUT_COHORT_RETENTION_SQL = """
with r as (select distinct racer_id, substr(trim(term), 1, 4)::int * 2 + substr(trim(term), 6, 1)::int - 1 ti
           from racer_terms where regexp_matches(trim(term), '^[0-9]{4}H[12]$')),
d as (select racer_id, min(ti) cti from r group by 1),
lim as (select min(ti) lo, max(ti) hi from r),
c as (select cti, count(*) cohort_size from d, lim where cti > lo group by 1),
grid as (select c.cti, k offset_terms, c.cohort_size from c, lim, range(0, lim.hi - c.cti + 1) t(k)),
a as (select d.cti, r.ti - d.cti k, count(*) active from d join r using (racer_id), lim
      where d.cti > lim.lo group by 1, 2)
select (g.cti // 2)::varchar || case when g.cti % 2 = 0 then 'H1' else 'H2' end cohort,
       g.offset_terms::int offset_terms, g.cohort_size, coalesce(a.active, 0)::bigint active,
       coalesce(a.active, 0) / g.cohort_size share
from grid g left join a on a.cti = g.cti and a.k = g.offset_terms
"""

TOP_RACERS_BY_BRANCH_SQL = """
with r as (select distinct * from race_results),
p as (select racer_id, """ + _TERM_OF_DATE_SQL + """ term,
             sum(case when trim(finish) not in ('K0','K1') then 1 else 0 end)::bigint starts,
             sum(""" + _POINTS_SQL + """) pts from r group by 1, 2),
t as (select racer_id, trim(term) term, arg_max(branch, (published_on, branch)) branch
      from racer_terms where regexp_matches(trim(term), '^[0-9]{4}H[12]$') group by 1, 2),
j as (select p.term, t.branch, p.racer_id, p.starts, p.pts / p.starts points_rate
      from p join t using (racer_id, term) where p.starts >= 30),
k as (select *, rank() over (partition by term, branch order by points_rate desc)::int branch_rank from j)
select * from k where branch_rank <= 10
"""


# -- similarity ------------------------------------------------------------------

COURSES = [1, 2, 3, 4, 5, 6]


def course_profiles(results: DataFrame, min_starts: int) -> DataFrame:
    """Per eligible racer: top-two finishes per course 1..6, the sum of their squares and the unit direction."""
    s = results.filter(F.col("course").isNotNull() & R.is_start())
    per = (s.groupBy("racer_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(((F.col("course") == c) & R.is_top_two()).cast("int")).alias(f"t{c}")
                   for c in COURSES])
            .filter(F.col("n") >= min_starts))
    per = per.withColumn("squares", sum(F.col(f"t{c}") * F.col(f"t{c}") for c in COURSES))
    directions = [F.when(F.col("squares") > 0, F.col(f"t{c}") / F.sqrt("squares")).otherwise(0.0).alias(f"u{c}")
                  for c in COURSES]
    return per.select("racer_id", "squares", *[f"t{c}" for c in COURSES], *directions,
                      (F.col("squares") > 0).alias("nonzero"))


def _cell(grid: int) -> F.Column:
    return F.array(*[F.least(F.floor(F.col(f"u{c}") * grid), F.lit(grid - 1)).cast("int")
                     for c in COURSES])


def _neighbour_cells(grid: int) -> F.Column:
    """All cell keys within one cell of the racer's own cell, clipped to the grid.

    The 3^6 offsets are enumerated as the base-3 digits of 0..728, each
    digit minus one.
    """
    dims = len(COURSES)
    own = _cell(grid)
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(3 ** dims - 1)),
        lambda i: F.transform(
            F.sequence(F.lit(0), F.lit(dims - 1)),
            lambda j: own[j] + (F.floor(i / F.pow(F.lit(3), j)) % 3).cast("int") - 1))
    return F.filter(keys, lambda key: F.forall(key, lambda x: (x >= 0) & (x < grid)))


def _pairs(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Pairs that agree on ``on``, with their cosine and ``closeness`` to rank each racer's others by.

    The counts are whole numbers, so the squared dot product over the other's
    squared length orders the cosines of one racer without rounding:
    profiles of one direction but different size tie.
    """
    left = a.select("racer_id", F.col("squares").alias("a_squares"),
                    *[F.col(f"t{c}").alias(f"a{c}") for c in COURSES], *on)
    right = b.select(F.col("racer_id").alias("other_id"), F.col("squares").alias("b_squares"),
                     *[F.col(f"t{c}").alias(f"b{c}") for c in COURSES], *on)
    both = (F.col("a_squares") > 0) & (F.col("b_squares") > 0)
    closeness = (F.col("dot") * F.col("dot")).cast("decimal(20,0)") / F.col("b_squares").cast("decimal(17,0)")
    cosine = F.col("dot") / (F.sqrt("a_squares") * F.sqrt("b_squares"))
    return (left.join(right, on).filter(F.col("racer_id") != F.col("other_id"))
                .withColumn("dot", sum(F.col(f"a{c}") * F.col(f"b{c}") for c in COURSES))
                .select("racer_id", "other_id", F.when(both, cosine).otherwise(0.0).alias("similarity"),
                        F.when(both, closeness).otherwise(0).alias("closeness")))


def racer_similarity(spark: SparkSession, root: str, min_starts: int = 50, k: int = 5,
                     grids: tuple[int, ...] = (16, 8, 4, 3)) -> DataFrame:
    """For each racer, the racers with the most similar top-two-by-course profile.

    Cosine similarity of the six-number profiles is the dot product of
    their unit directions.  Directions are bucketed on a grid with ``g``
    cells per axis; a racer is compared only with racers in its own and the
    adjacent cells (an equi-join on cell keys).  Any racer outside that
    neighbourhood differs by more than one cell width in some course, so its
    cosine is below 1 - 1/(2 g^2).  When the racer's k-th best candidate
    beats that bound, its candidates' competition ranks are exact and it is
    resolved.  Unresolved racers move to the next, coarser grid.  Only those
    left after the coarsest grid are compared with every eligible racer:
    racers with an all-zero profile (similarity 0 with everyone, so all tie)
    and racers in sparse regions.
    """
    prof = course_profiles(RaceData(spark, root).results(), min_starts).transform(materialize)
    empty = spark.createDataFrame(
        [], "racer_id bigint, other_id bigint, similarity double, sim_rank int")
    if prof.isEmpty():
        return empty
    nonzero = prof.filter("nonzero")
    pending = nonzero.select("racer_id").transform(materialize)
    resolved_parts = []
    for g in grids:
        if pending.isEmpty():
            break
        bound = 1.0 - 1.0 / (2.0 * g * g)
        a = (nonzero.join(pending, "racer_id", "left_semi")
                    .withColumn("__key", F.explode(_neighbour_cells(g))))
        b = nonzero.withColumn("__key", _cell(g))
        cand = _pairs(a, b, ["__key"])
        w = Window.partitionBy("racer_id").orderBy(F.col("closeness").desc())
        ranked = (cand.withColumn("sim_rank", F.rank().over(w).cast("int"))
                      .withColumn("__pos", F.row_number().over(w)))
        kth = (ranked.filter(F.col("__pos") == k)
                     .filter(F.col("similarity") > bound)
                     .select("racer_id"))
        done = ranked.join(kth, "racer_id", "left_semi").filter(F.col("sim_rank") <= k)
        done = done.select("racer_id", "other_id", "similarity", "sim_rank").transform(materialize)
        resolved_parts.append(done)
        pending = pending.join(kth, "racer_id", "left_anti").transform(materialize)
    # The residue and the zero profiles are compared with every eligible racer.
    rest = (prof.join(pending, "racer_id", "left_semi")
                .unionByName(prof.filter(~F.col("nonzero"))))
    everyone = _pairs(rest.withColumn("__all", F.lit(0)), prof.withColumn("__all", F.lit(0)), ["__all"])
    w = Window.partitionBy("racer_id").orderBy(F.col("closeness").desc())
    tail = (everyone.withColumn("sim_rank", F.rank().over(w).cast("int"))
                    .filter(F.col("sim_rank") <= k)
                    .select("racer_id", "other_id", "similarity", "sim_rank"))
    out = tail
    for part in resolved_parts:
        out = out.unionByName(part)
    return out
