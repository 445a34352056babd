"""Substring dedup: seed and extend.

Every window of 20 words names its smallest hashed run of 6 words as its
anchor, so equal windows have equal anchors (winnowing).  The windows around
one anchor form a block.  Blocks meet on their anchors.  A block whose words
all match an earlier one is a repeat as it stands.  Where blocks share an
anchor but end differently, the match is extended window by window to find
how far it reaches.  Overlapping repeats merge into maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import Words, chunks, mix, read, run_hashes

WINDOW = 20
SEED = 6


def _first_only(keys: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For rows in document order: 0 for the first row of each key, else 1.

    A row that is the first one again (same document, same place) gets 2.
    """
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    same = (docs[first][group] == docs) & (at[first][group] == at)
    again = np.where(same, 2, 1)
    again[first] = 0
    return again


def _in_order(batch: pa.RecordBatch, texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Ids and texts by ascending id, and the rows they came from."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], [texts[i] for i in order], order


def _table(seed, block, docs, at, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "seed": seed, "block": block, "doc_id": pa.array(docs, pa.int64()),
        "at": pa.array(at, pa.int32()), "n": pa.array(n, pa.int32())})


ROWS = "seed long, block long, doc_id long, at int, n int"


def blocks(docs: DataFrame) -> DataFrame:
    """(seed, block, doc_id, at, n): n windows from word ``at`` on share the anchor ``seed``.

    ``block`` is a hash of all their words.  What repeats within one task's texts
    comes without seed, as decided: the task sends a common passage on once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            ids, texts, _ = _in_order(batch, texts)
            words = Words(texts)
            hashes = words.hashes()
            at, window = words.windows(hashes, WINDOW)
            if not len(at):
                continue
            runs = run_hashes(hashes, SEED)
            choice = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - SEED + 1).argmin(axis=1)
            anchor = at + choice[at]
            begin = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            n = np.diff(np.append(begin, len(at)))
            block = mix(window[begin] + mix(window[begin + n - 1] + n.astype(np.uint64)))
            text = words.text_of()[at[begin]]
            doc, start = ids[text], at[begin] - words.first[text]
            again = _first_only(block, doc, start)
            keep = again < 2
            seed = pa.array(runs[anchor[begin]].view(np.int64)[keep], mask=again[keep] == 1)
            yield _table(seed, block.view(np.int64)[keep], doc[keep], start[keep], n[keep])

    return docs.mapInArrow(run, ROWS)


def _edge_windows(docs: DataFrame) -> DataFrame:
    """Single windows of the blocks listed in ``edges`` (at, n), hashed as ``seed``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            ids, texts, order = _in_order(batch, texts)
            edges = batch.column("edges").take(pa.array(order))
            words = Words(texts)
            window = run_hashes(words.hashes(), WINDOW)
            flat = edges.flatten()
            start, n = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            text = np.repeat(np.arange(len(texts)), np.diff(edges.offsets.to_numpy()))
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text, at = np.repeat(text, n), np.repeat(start, n) + step
            # In order of place, so that the first of equal windows is the earliest.
            order = np.lexsort((at, text))
            text, at = text[order], at[order]
            found = window[words.first[text] + at]
            again = _first_only(found, ids[text], at)
            keep = again < 2
            seed = pa.array(found.view(np.int64)[keep], mask=again[keep] == 1)
            yield _table(seed, pa.nulls(keep.sum(), pa.int64()), ids[text][keep], at[keep],
                         np.ones(keep.sum()))

    return docs.mapInArrow(run, ROWS)


def repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): for each document with repeats, the (at, n) of windows seen earlier.

    ``docs`` has a doc_id of its own for each text.  ``n`` consecutive windows from word ``at`` on
    also start in a document of smaller id, or earlier in the same one.
    """
    place = Window.partitionBy("seed", "block").orderBy("doc_id", "at")
    ends = Window.partitionBy("seed")
    met = blocks(docs)
    seen = met.filter("seed is not null").select(
        "doc_id", "at", "n", (F.rank().over(place) > 1).alias("earlier"),
        (F.min("block").over(ends) != F.max("block").over(ends)).alias("edge"))
    known = met.filter("seed is null").select("doc_id", "at", "n", F.lit(True), F.lit(False))
    found = stored(seen.filter("earlier or edge").union(known), "blocks")

    edges = (found.filter("not earlier").groupBy(F.col("doc_id").alias("of"))
             .agg(F.collect_set(F.struct("at", "n")).alias("edges")))
    single = _edge_windows(docs.join(edges, docs["doc_id"] == edges["of"]).select("doc_id", "text", "edges"))
    place = Window.partitionBy("seed").orderBy("doc_id", "at")
    later = (single.withColumn("rank", F.rank().over(place)).filter("rank > 1 or seed is null")
             .select("doc_id", "at", "n"))
    return (found.filter("earlier").select("doc_id", "at", "n").union(later)
            .groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("spans")))


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a 20-word window that also starts earlier in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal repeats as
    word spans, end exclusive) and ``text`` (kept words joined by one space).
    Earlier means in a document of smaller id, or before in the same one; all
    windows are judged on the input.  A null text has no words.  Rows that
    share an id come in the order of their texts; a row without id stays whole.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    named = rows.filter(F.col("doc_id").isNotNull())
    if named.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return _without(rows, repeats(named))
    # Give every row an id of its own that keeps their order.
    own = stored(rows.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text").select(
        F.monotonically_increasing_id().alias("doc_id"), "text", F.col("doc_id").alias("given")), "own-ids")
    kept = _without(own.select("doc_id", "text"), repeats(own.filter("given is not null")))
    return kept.join(own.select("doc_id", "given"), "doc_id").withColumn("doc_id", F.col("given")).drop("given")


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` without the spans ``found`` in them (see :func:`drop_repeats`)."""
    found = found.withColumnRenamed("doc_id", "of")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            out = [_cut(t.split(), s or []) for t, s in zip(texts, batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([x[0] for x in out], pa.int64()),
                "n_removed": pa.array([sum(b - a for a, b in x[1]) for x in out], pa.int64()),
                "removed": pa.array([[{"begin": a, "end": b} for a, b in x[1]] for x in out],
                                    pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                "text": pa.array([x[2] for x in out], pa.binary()).cast(pa.string())})

    return (rows.join(found, rows["doc_id"] == found["of"], "left").select("doc_id", "text", "spans")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, "
                             "removed array<struct<begin: long, end: long>>, text string"))


def _cut(words: list[bytes], spans: list[dict]) -> tuple[int, list[tuple[int, int]], bytes]:
    """Number of words, merged spans of repeated ones, and the others joined."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted((s["at"], s["at"] + s["n"] + WINDOW - 1) for s in spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    kept, at = [], 0
    for begin, end in merged:
        kept += words[at:begin]
        at = end
    return len(words), merged, b" ".join(kept + words[at:])


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words, repeated words and the hash of what is left of every row of ``documents``."""
    kept = drop_repeats(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
