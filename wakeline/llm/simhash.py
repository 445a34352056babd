"""Near-duplicate documents by SimHash, with pigeonring candidate search.

A fingerprint is cut into segments laid on a ring.  If two fingerprints
differ in at most d of 64 bits, then from some segment on, every chain of l
consecutive segments holds at most l * d / segments differing bits.  The first
segments of that chain have a budget of zero, so they are an equality key for
a join; the longer chains prune what the join finds before the full distance
is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .components import connected_components
from .words import chunks, read

SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints sharing a key with more than this many others are linked by one-bit neighbours.
CROWD = 64
_BLOCK = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of a UTF-8 text over shingles of ``width`` words, as a signed 64-bit number.

    A-Z count as a-z.  A text with fewer words is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles[at:at + _BLOCK]],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every row of (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            bits = [fingerprint(t, width) for t in texts]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "bits": pa.array(bits, pa.int64())})

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def _ring(max_bits: int) -> tuple[Column, int]:
    """The fingerprint as seen from every start on the ring, and the length of the equality key."""
    turns = [F.col("bits")] + [
        F.shiftleft("bits", k * SEGMENT_BITS).bitwiseOR(F.shiftrightunsigned("bits", 64 - k * SEGMENT_BITS))
        for k in range(1, SEGMENTS)]
    equal = sum(1 for n in range(1, SEGMENTS + 1) if n * max_bits < SEGMENTS)
    return F.posexplode(F.array(*turns)).alias("start", "turned"), equal


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (id, bits) within ``max_bits`` (1 or 2).

    Every pair within the distance is linked, directly or through others that are.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    view, equal = _ring(max_bits)
    ring = prints.select("id", "bits", view).withColumn(
        "key", F.shiftrightunsigned("turned", 64 - equal * SEGMENT_BITS))
    crowd = ring.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(ring.join(crowd, ["start", "key"]), "ring")

    left, right = (shared.filter(F.col("n") <= CROWD).alias(x) for x in "ab")
    differ = F.col("a.turned").bitwiseXOR(F.col("b.turned"))
    pairs = left.join(right, (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
                      & (F.col("a.id") < F.col("b.id")))
    for n in range(equal + 1, SEGMENTS + 1):
        if n == SEGMENTS or (n + 1) * max_bits // SEGMENTS > n * max_bits // SEGMENTS:
            chain = F.shiftrightunsigned(differ, 64 - n * SEGMENT_BITS)
            pairs = pairs.filter(F.bit_count(chain) <= n * max_bits // SEGMENTS)
    pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))

    # Two fingerprints within two bits have a common neighbour one bit from each (or one of the
    # two is it).  At most 65 fingerprints neighbour one value, so no group is large.
    flips = F.array(F.lit(0), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
    near = (shared.filter(F.col("n") > CROWD).select("id", "bits").distinct()
            .select("id", F.explode(flips).alias("flip"), "bits")
            .withColumn("middle", F.col("bits").bitwiseXOR(F.col("flip"))))
    groups = near.groupBy("middle").agg(
        F.collect_list("id").alias("ids"), F.max(F.when(F.col("flip") == 0, F.col("id"))).alias("own"))
    if max_bits == 1:
        groups = groups.filter(F.col("own").isNotNull())
    stars = groups.filter(F.size("ids") > 1).select(F.array_min("ids").alias("a"),
                                                    F.explode("ids").alias("b")).filter("a != b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` (SimHash) and ``component_id`` for every input row.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.  Texts without words
    (or null) have fingerprint 0 and link like any other.  A row without an
    id is left out of the links but keeps a row, with its own fingerprint's component.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    prints = stored(fingerprints(rows, width), "fingerprints")
    # Copies share a fingerprint; its smallest id stands for all of them.
    heads = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "fingerprint-heads")
    found = connected_components(links(heads.filter(F.col("id").isNotNull()), max_bits))
    named = (heads.join(found, heads["id"] == found["node"], "left")
             .select(F.col("bits").alias("head_bits"), F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named, prints["bits"] == named["head_bits"])
            .select("doc_id", "bits", "component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        "component_id")
