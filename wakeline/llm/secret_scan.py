"""Secret scan with corpus-wide ownership.

Patterns find credentials by their form.  How often a value occurs tells
the rest: a placeholder from some tutorial turns up at many owners, a
live credential at one.  Long mixed tokens that no pattern names are
reported as secrets, too, if only one owner has them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .words import read

ASSIGN = ("((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?"
          "([A-Za-z0-9+/_.=-]+)")
# Kind, pattern, the group that holds the value and its least length, in order of listing.
BASE_KINDS = [("assign", ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
              ("hex", "[0-9a-f]{24,}", 0, 24)]
# A long token with lower-case letters, capitals and digits, as generated keys have.
TOKEN = ("token", "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
                  "[A-Za-z0-9+/_-]{24,}", 0, 24)
MANY_REPOSITORIES = 20
SPANS = "array<struct<start: int, rank: int, end: int, kind: string, hash: bigint>>"
MARK = "\x01"
# An even number, so that every block begins outside a match.
BLOCK_PARTS = 256


def spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (start, rank, end, kind, hash) for the matches whose value is long enough.

    Positions are code points, end exclusive.  ``hash`` stands for the value.
    The parts of a text are read in blocks, because an array that grows is copied at every step.
    """
    # No pattern matches the mark or what replaces it, so both leave the matches as they are.
    clean = F.replace(text, F.lit(MARK), F.lit("\x02"))
    parts = F.split(F.regexp_replace(clean, pattern, f"{MARK}$0{MARK}"), MARK)
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)
    nothing = F.from_json(F.lit("[]"), SPANS)

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        one = F.struct(state["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                       F.lit(kind).alias("kind"), F.xxhash64(value(part)).alias("hash"))
        keep = state["inside"] & (F.length(value(part)) >= least)
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(keep, F.concat(state["found"], F.array(one)))
                        .otherwise(state["found"]).alias("found"))

    def in_block(block: Column, begin: Column) -> Column:
        start = F.struct(begin.alias("at"), F.lit(False).alias("inside"), nothing.alias("found"))
        return F.aggregate(block, start, step, lambda state: state["found"])

    def in_blocks(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda seen, block: F.concat(
            seen, F.array(F.element_at(seen, -1) + F.length(F.array_join(block, "")))))
        return F.flatten(F.zip_with(blocks, F.slice(begins, 1, F.size(blocks)), in_block))

    def cut(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_PARTS)),
                           lambda i: F.slice(parts, i, F.lit(BLOCK_PARTS)))

    return _once(_once(parts, cut), in_blocks)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def listed(found: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
         owner: str = "source") -> DataFrame:
    """Find secrets in every text and tell live-looking ones from copied examples.

    Returns one row per input row: ``doc_id``, ``base`` (spans of the named patterns), ``added``
    (long tokens found at one owner only), and ``n_live`` and ``n_copied``: distinct values that
    one owner has, and that several have.  A value in ``MANY_REPOSITORIES`` repositories
    counts as copied even at one owner.  ``repository`` and ``owner`` are the columns that say where
    a text comes from; null is an owner of its own.  A null text has no spans.  Rows that
    repeat an id, or have none, are judged each.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(repository).cast("string").alias("repository"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), body.alias("body"))
    scanned = rows.select("doc_id", "repository", "owner",
                          F.concat(*[spans(F.col("body"), i, *k) for i, k in enumerate(BASE_KINDS)]).alias("base"),
                          spans(F.col("body"), len(BASE_KINDS), *TOKEN).alias("tokens"))
    apart = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    scanned = stored(scanned.withColumns({"tokens": apart, "row": F.monotonically_increasing_id()}), "secrets")

    values = scanned.select("row", "repository", "owner", F.explode(F.concat("base", "tokens")).alias("s"),
                            F.col("s.hash").alias("hash"))
    spread = values.groupBy("hash").agg(F.count_distinct("owner").alias("owners"),
                                        F.count_distinct("repository").alias("repositories"))
    live = (F.col("owners") == 1) & (F.col("repositories") < MANY_REPOSITORIES)
    judged = values.join(spread.withColumn("live", live), "hash")
    by_row = judged.groupBy("row").agg(
        F.collect_set(F.when(F.col("live") & (F.col("s.kind") == TOKEN[0]), F.col("s"))).alias("added"),
        F.count_distinct(F.when(F.col("live"), F.col("hash"))).alias("n_live"),
        F.count_distinct(F.when(~F.col("live"), F.col("hash"))).alias("n_copied"))
    return scanned.join(by_row, "row", "left").select(
        "doc_id", "base", F.coalesce("added", F.slice("tokens", 1, 0)).alias("added"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every row of ``documents``, where a source is an owner and a document a repository."""
    found = scan(read(spark, root, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    count = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
             for kind, *_ in BASE_KINDS]
    return found.select("doc_id", *count, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"), "n_live", "n_copied")
