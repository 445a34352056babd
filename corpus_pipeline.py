"""Corpus pipeline: from raw documents to a weighted training mix.

Each stage takes (spark, docs, data_root) and returns the documents it keeps; the
last one says how often to take each.  Every stage is written to shared
storage before the next one reads it, so a lost executor never sends the pipeline back.

Verdicts apply to rows, not ids: a document without an id is judged like any
other, and near-duplicate removal leaves one row at most for each id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import decontamination, lines, mixing, quality, simhash
from wakeline.llm.words import read
from wakeline.session import stored


# A name that no table of documents uses itself.
ROW = "pipeline_row_number"


def numbered(docs: DataFrame) -> DataFrame:
    """Store ``docs`` with a number for each row, ``ROW``, which finds it again whatever its id is."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = numbered(docs)
    kept = quality.quality(rows, ROW).filter("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").drop(ROW)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that an earlier document holds, and documents that lose all their words."""
    kept = lines.dedup_lines(docs, carry=True)
    kept = kept.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_chars = F.when(F.col("n_dropped") == 0, F.col("carried.n_chars")).otherwise(F.length("text")).cast("long")
    own = {"text": F.col("text"), "n_chars": n_chars}
    return kept.select(*[own.get(c, F.col(f"carried.{c}")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates.

    A document without an id stays only if no other of its group has one.  Of
    rows that share an id, the first that would stay does.
    """
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW)
    first = (rows.select("doc_id", ROW).join(groups, ROW)
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.*"))
    kept = (first.groupBy("doc_id", F.when(F.col("nameless"), F.col(ROW)).alias("own"))
            .agg(F.min(ROW).alias(ROW)).select(ROW))
    return rows.join(kept, ROW, "left_semi").drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    rows = numbered(docs)
    found = decontamination.find_items(rows, read(spark, root, "benchmark"), ROW)
    leaks = stored(found.select(F.col("doc_id").alias(ROW)).distinct(), "leaks")
    return rows.join(leaks, ROW, "left_anti").drop(ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """How many copies of each document the training mix takes."""
    return mixing.mix(docs)


STAGES = [("quality rules", keep_quality), ("line dedup", drop_repeated_lines),
          ("near-duplicate removal", drop_near_duplicates), ("benchmark decontamination", drop_benchmark_leaks),
          ("source mixing", mix_sources)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Send ``documents`` through all stages; the result is that of the last."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
