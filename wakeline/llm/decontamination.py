"""Benchmark decontamination: find test items inside training documents.

An item is found if a document holds at least 80 % of its five-word shingles.
Items are partitioned by size, and each size class has its own MinHash sketch
length: a few more than the number of shingles that a match may lack.  So a
document that contains an item shares that few sketch values with it,
however long the document is, and no item is missed.  Only documents that do are read
again, to count the item's shingles exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .words import read

CONTAINMENT = 0.8
# Sketch values that a document must share with an item to be compared with it.
AGREE = 2
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: hashes of every five consecutive words, in lower case.

    A text of fewer words has one shingle of all of them; a null text or one without words has none.
    """
    bare = F.btrim(F.lower(F.col("text").cast("string")), F.lit(" \t\n\v\f\r"))
    words = F.transform(F.split(bare, WORD_GAP), lambda w: F.xxhash64(w))

    def runs(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - 5, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(5)]))

    # The outer array binds a text's words to a name, so that they are split once, not once a shingle.
    shingles = F.element_at(F.transform(F.array(words), runs), 1)
    return texts.withColumn("shingles", F.when(F.length(bare) > 0, shingles)).drop("text")


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text: str = "text") -> DataFrame:
    """Documents that hold at least 80 % of a test item's distinct shingles.

    Returns one row per (``doc_id``, ``item_id``) with ``n_shingles`` of the item, ``n_shared`` and
    ``containment``.  Items of fewer than five words match only documents of
    exactly those words.  Null and empty texts match nothing, nor do documents without an id; repeated
    rows count once.  Of several texts of one item, the one held most fully counts.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    items = stored(with_shingles(items).filter("shingles is not null").distinct()
                   .select("item_id", F.array_sort(F.array_distinct("shingles")).alias("item"))
                   .select("*", F.monotonically_increasing_id().alias("item_number"), F.size("item").alias("n_shingles"),
                           F.ceil(F.size("item") * CONTAINMENT).cast("int").alias("needed")), "items")
    # The smallest hashes of an item are its MinHash sketch.
    agree = F.least("needed", F.lit(AGREE))
    sketches = stored(items.select("item_number", agree.alias("agree"), F.explode(
        F.slice("item", F.lit(1), F.col("n_shingles") - F.col("needed") + agree)).alias("value")), "sketches")

    def exploded(texts: DataFrame) -> DataFrame:
        # An outer explode infers no filter on the shingles, which would compute them twice.
        return with_shingles(texts).select("doc_id", F.explode_outer("shingles").alias("value"))

    candidates = stored(exploded(docs).join(sketches, "value").distinct()
                        .groupBy("doc_id", "item_number", "agree").agg(F.count(F.lit(1)).alias("n"))
                        .filter("n >= agree").select("doc_id", "item_number"), "candidates")
    suspects = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    wanted = stored(candidates.join(items, "item_number")
                    .select("doc_id", "item_id", "item_number", "n_shingles", "needed", F.explode("item").alias("value")), "wanted")
    best = F.max(F.struct((F.col("n_shared") / F.col("n_shingles")).alias("containment"), "n_shingles", "n_shared"))
    return (exploded(suspects).join(wanted, ["doc_id", "value"]).distinct()
            .groupBy("doc_id", "item_id", "item_number", "n_shingles", "needed").agg(F.count(F.lit(1)).alias("n_shared"))
            .filter("n_shared >= needed")
            .groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.n_shingles", "best.n_shared", "best.containment"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every ``benchmark`` item found in a row of ``documents``."""
    return find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
