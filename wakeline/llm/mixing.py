"""Mix sources to target weights with pivotal dependent rounding.

Every document of a source gets the same expected number of copies, target
words / source words.  The whole part is taken as is; the fractional part is a
copy probability that is rounded by the pivotal method: two documents trade
probability at random, word mass for word mass, until one of them is decided.
Each leaf group of documents leaves at most one undecided document, and a
reduction tree combines those, so a source misses its target by less than one
document, as a rule a short one, however many tasks take part.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import read

MAX_COPIES = 3
LEAF_ROWS = 2_000
FAN_IN = 64
WORD = "[^\\x20\\x09-\\x0D]+"


def target_words(sources: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size).

    Sources ordered by code point, null last, weigh 1, 2, 3, 1, 2, 3, ...
    Targets share all words by weight; a target stops at ``MAX_COPIES`` times
    its source, and the excess is shared again by weight.
    """
    # One row per source: the order of their names is the only thing ranked globally.
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    table = stored(sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1), "weights")
    limit = MAX_COPIES * F.col("source_size")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight; it only grows as sources reach their limit.
    level, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * F.lit(level) >= limit
        row = table.agg(F.sum(F.when(at_limit, limit).otherwise(0)).alias("held"),
                        F.sum(F.when(at_limit, 0).otherwise(F.col("weight"))).alias("weight"),
                        F.sum(at_limit.cast("int")).alias("full")).first()
        if not row["weight"] or row["full"] == full:
            break
        full, level = row["full"], (total - row["held"]) / row["weight"]
    target = F.least(F.col("weight") * F.lit(level), limit.cast("double"))
    return table.withColumn("target", target).drop("weight")


def _draw(seed: int, level: int, doc_id: int) -> float:
    """A uniform number in [0, 1) that depends only on its arguments."""
    return xxhash.xxh64_intdigest(f"{level}:{doc_id}", seed) / 2.0 ** 64


def settle_large(ids: list[int], sizes: list[int], chances: list[float], seed: int) -> list[float]:
    """Decide documents above 1 % of the group's words first, each against all smaller ones.

    ``sizes`` descend.  The smaller documents together take over what the large
    one gains or loses.  Where they can't, the choice that misses the sum by less wins.
    """
    p, size = np.array(chances), np.array(sizes, dtype=float)
    for i in range(int((size > size.sum() / 100).sum())):
        rest, below = p[i + 1:], size[i + 1:]
        up, down = (1 - p[i]) * size[i], p[i] * size[i]
        held, room = rest @ below, (1 - rest) @ below
        if not 0 < p[i] < 1:
            continue
        over, under = max(0.0, up - held), max(0.0, down - room)
        if over < under or over == under and _draw(seed, 0, ids[i]) < p[i]:
            p[i], p[i + 1:] = 1.0, rest * (1 - up / held if not over else 0.0)
        else:
            p[i], p[i + 1:] = 0.0, rest + (1 - rest) * (down / room if not under else 1.0)
    return np.clip(p, 0, 1).tolist()


def pivot(ids: list[int], sizes: list[int], chances: list[float], seed: int,
          level: int) -> list[float]:
    """Round copy probabilities to 0 or 1 in order; at most one stays between.

    Each step moves word mass between the open document and the next one, so
    the sum of size * probability never changes, and each keeps its expected
    probability.
    """
    out = list(chances)
    open_at = None
    for j, q in enumerate(chances):
        if not 0 < q < 1:
            continue
        if open_at is None:
            open_at = j
            continue
        i, p = open_at, out[open_at]
        a, b = sizes[i], sizes[j]
        up = min((1 - p) * a, q * b)      # mass that i can take from j
        down = min(p * a, (1 - q) * b)    # mass that j can take from i
        if _draw(seed, level, ids[j]) * (up + down) < down:
            p, q = (1.0 if up == (1 - p) * a else p + up / a), (0.0 if up == q * b else q - up / b)
        else:
            p, q = (0.0 if down == p * a else p - down / a), (1.0 if down == (1 - q) * b else q + down / b)
        out[i], out[j] = p, q
        open_at = i if 0 < p < 1 else j if 0 < q < 1 else None
    return out


def _round_groups(rows: DataFrame, seed: int, level: int) -> DataFrame:
    """Run :func:`pivot` over the chances of every (source, leaf) group."""
    at = rows.columns.index("chance")

    def run(group: pa.Table) -> pa.Table:
        # Large documents are decided first, so a small one stays open at the end.
        group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])
        ids, sizes, chances = (group[c].to_pylist() for c in ("doc_id", "size", "chance"))
        chances = settle_large(ids, sizes, chances, seed) if level == 0 else chances
        rounded = pivot(ids, sizes, chances, seed, level)
        return group.set_column(at, "chance", pa.array(rounded, pa.float64()))

    return rows.groupBy("source", "leaf").applyInArrow(run, rows.schema)


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        seed: int = 0) -> DataFrame:
    """Choose how often to take each document so that sources meet their targets.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words in the
    text; null text 0), ``source_size``, ``target`` (words wanted from the
    source), ``copies`` (0 to 3) and ``taken`` (copies * size).

    A null source is a source of its own, ordered last.  Documents without
    words are never taken.  Repeated rows are rounded on their own.  The
    choice depends on ids, sizes and ``seed`` only, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0))
    docs = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              size.cast("long").alias("size")), "sizes")
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.ceil(F.count(F.lit(1)) / LEAF_ROWS).alias("leaves"))
    targets = stored(target_words(totals).withColumnRenamed("source", "name"), "targets")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rounded = (docs.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
               .withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.floor(rate))
               .withColumn("leaf", F.pmod(F.xxhash64("doc_id", "size"), F.col("leaves")))
               .drop("leaves"))
    groups = targets.agg(F.max("leaves")).first()[0] or 1
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided, level = [], 0
    while True:
        rounded = stored(_round_groups(rounded, seed, level), "rounded")
        decided.append(rounded.filter(~undecided))
        rounded = rounded.filter(undecided)
        if groups == 1:
            break
        level, groups = level + 1, -(-groups // FAN_IN)
        rounded = rounded.withColumn("leaf", F.floor(F.col("leaf") / FAN_IN))
    # At most one document of a source is still open; its own draw decides it.
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    decided.append(rounded.withColumn("chance", (draw < F.col("chance")).cast("double")))
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return reduce(DataFrame.unionByName, decided).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every row of ``documents``."""
    return mix(read(spark, root, "documents")).drop("copies")
