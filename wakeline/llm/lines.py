"""Reversible line dedup: cuckoo filters in front of exact reference counts.

An exact table counts references: which document holds which line.  In front
of it stand cuckoo filters of all line keys, in shards.  A key that its filter
has not seen before occurs once and is never looked up in the exact table,
which is the case for most lines of a corpus.  Removing documents takes back
their references and their keys' prints; the next document that holds a line
then owns it, as if the removed ones had never been there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import stored
from .words import chunks, read

MIN_CHARS = 10
SHARD_BYTES = 64 << 20
SPACE = b" \t\n\v\f\r"
SLOTS = 4
MAX_KICKS = 200


class CuckooFilter:
    """A set of 64-bit keys that may report a few absent keys as present.

    Each key leaves a 16-bit print in one of two buckets, so it can be taken
    out again.
    """

    def __init__(self, buckets: int = 256, table: bytes | None = None):
        self.table = (np.frombuffer(table, dtype=np.uint16).reshape(-1, SLOTS).tolist() if table
                      else [[0] * SLOTS for _ in range(buckets)])

    def _places(self, key: int) -> tuple[int, int, int]:
        print_ = (key >> 48) or 1
        first = key & (len(self.table) - 1)
        return print_, first, self._other(first, print_)

    def _other(self, bucket: int, print_: int) -> int:
        return bucket ^ ((print_ * 0x5BD1E995) & (len(self.table) - 1))

    def __contains__(self, key: int) -> bool:
        print_, first, second = self._places(key)
        return print_ in self.table[first] or print_ in self.table[second]

    def add(self, key: int) -> bool:
        """Add a key; False if there is no room for it."""
        print_, first, second = self._places(key)
        for bucket in (first, second):
            if 0 in self.table[bucket]:
                self.table[bucket][self.table[bucket].index(0)] = print_
                return True
        bucket, moved = second, []
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            moved.append((bucket, slot))
            print_, self.table[bucket][slot] = self.table[bucket][slot], print_
            bucket = self._other(bucket, print_)
            if 0 in self.table[bucket]:
                self.table[bucket][self.table[bucket].index(0)] = print_
                return True
        for bucket, slot in reversed(moved):
            print_, self.table[bucket][slot] = self.table[bucket][slot], print_
        return False

    def remove(self, key: int) -> None:
        """Take out one print of a key that was added."""
        print_, *places = self._places(key)
        for bucket in places:
            if print_ in self.table[bucket]:
                self.table[bucket][self.table[bucket].index(print_)] = 0
                return

    def to_bytes(self) -> bytes:
        return np.array(self.table, dtype=np.uint16).tobytes()


class FilterShard:
    """Cuckoo filters of one shard; a further, larger one opens when the last is full."""

    def __init__(self, tables: list[bytes] | None, expected: int):
        self.filters = [CuckooFilter(table=t) for t in tables or []]
        self.expected = expected

    def __contains__(self, key: int) -> bool:
        return any(key in f for f in self.filters)

    def add(self, key: int) -> None:
        while not self.filters or not self.filters[-1].add(key):
            self.filters.append(CuckooFilter(1 << (self.expected // 3 + 8).bit_length()))
            self.expected *= 2

    def remove(self, key: int) -> None:
        for f in self.filters:
            if key in f:
                f.remove(key)
                return

    def to_arrow(self, shard: int) -> pa.Table:
        return _shard_rows(shard, [], [f.to_bytes() for f in self.filters])


SHARD_SCHEMA = "shard long, key binary, filters array<binary>"


def _shard_rows(shard: int, keys: list[bytes], filters: list[bytes] | None) -> pa.Table:
    """A shard's reported keys, or one row with its filters."""
    n = len(keys) if filters is None else 1
    return pa.table({"shard": pa.array([shard] * n, pa.int64()),
                     "key": pa.array(keys if filters is None else [None], pa.binary()),
                     "filters": pa.array([filters] * n, pa.list_(pa.binary()))})


def line_key(line: bytes) -> bytes | None:
    """The 16-byte key of a UTF-8 line, or None for one of fewer than ``MIN_CHARS`` characters.

    Whitespace at both ends and the case of A-Z don't matter.
    """
    bare = line.strip(SPACE).lower()
    if len(bare) < MIN_CHARS or len(bare) < 4 * MIN_CHARS and len(bare.decode()) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(bare)


def references(docs: DataFrame) -> DataFrame:
    """(key, doc_id) for each distinct line key of each row of (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            keys = [{k for k in map(line_key, t.split(b"\n")) if k} for t in texts]
            at = np.repeat(np.arange(len(texts)), [len(k) for k in keys])
            yield pa.RecordBatch.from_pydict({"key": pa.array([k for x in keys for k in x], pa.binary()),
                                              "doc_id": batch.column("doc_id").take(pa.array(at))})

    return docs.mapInArrow(run, f"key binary, doc_id {docs.schema['doc_id'].dataType.simpleString()}")


class LineIndex:
    """The lines of a growing corpus, which documents can also leave.

    ``n_shards`` should grow with the corpus: about one for each 64 MB
    of text.  Every change writes new tables to shared storage, so a lost executor
    costs no more than a re-read.
    """

    def __init__(self, spark: SparkSession, n_shards: int):
        self.spark, self.n_shards = spark, n_shards
        self.references: DataFrame | None = None   # key, doc_id: the exact table
        self.seen: DataFrame | None = None         # keys that a filter had seen before
        self.filters: DataFrame | None = None      # shard, filters

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.n_shards))

    def _visit(self, keys: DataFrame, visit) -> DataFrame:
        """Let ``visit(filters, keys, counts)`` change each shard; store what it reports."""
        def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
            old = right["filters"].to_pylist()
            shard = FilterShard(old[0] if old else None, left.num_rows)
            found = visit(shard, left["key"].to_pylist(), left["n"].to_pylist())
            return pa.concat_tables([_shard_rows(key[0].as_py(), found, None),
                                     shard.to_arrow(key[0].as_py())])

        old = self.filters
        if old is None:
            old = self.spark.createDataFrame([], "shard long, filters array<binary>")
        out = stored(keys.withColumn("shard", self._shard()).groupBy("shard")
                     .cogroup(old.groupBy("shard")).applyInArrow(run, SHARD_SCHEMA), "line-shards")
        self.filters = out.filter(F.col("filters").isNotNull()).drop("key")
        return out.filter(F.col("key").isNotNull()).select("key")

    def insert(self, docs: DataFrame) -> None:
        """Add documents (doc_id, text) that the index doesn't hold yet."""
        def visit(shard: FilterShard, keys: list[bytes], counts: list[int]) -> list[bytes]:
            found = []
            for key, n in zip(keys, counts):
                number = int.from_bytes(key[:8], "little")
                if number in shard:
                    found.append(key)
                else:
                    shard.add(number)
                    if n > 1:
                        found.append(key)
            return found

        new = stored(references(docs.filter(F.col("doc_id").isNotNull())).distinct(), "line-references")
        # Counting first sends a common line to its shard once for each task, not for each document.
        found = self._visit(new.groupBy("key").agg(F.count(F.lit(1)).alias("n")), visit)
        self.seen = found if self.seen is None else self.seen.union(found).distinct()
        self.references = new if self.references is None else self.references.union(new)

    def remove(self, doc_ids: DataFrame) -> None:
        """Take documents (doc_id) out, with every trace of their lines."""
        def visit(shard: FilterShard, keys: list[bytes], counts: list[int]) -> list[bytes]:
            numbers = [int.from_bytes(k[:8], "little") for k in keys]
            for number in (x for x, n in zip(numbers, counts) if n == 0):
                shard.remove(number)
            # A key that stays may have relied on an equal print just removed.
            for number in (x for x, n in zip(numbers, counts) if n and x not in shard):
                shard.add(number)
            return []

        gone = self.references.join(doc_ids, "doc_id", "left_semi").select("key").distinct()
        left = stored(self.references.join(doc_ids, "doc_id", "left_anti").select("key", "doc_id"),
                      "line-references")
        print_ = [self._shard().alias("s"), F.substring("key", 7, 2).alias("p")]
        unused = stored(gone.join(left, "key", "left_anti").withColumn("n", F.lit(0)), "line-keys")
        alike = (left.select("key", *print_).distinct()
                 .join(unused.select(*print_).distinct(), ["s", "p"], "left_semi"))
        self._visit(unused.union(alike.select("key", F.lit(1))), visit)
        self.references = left

    def repeated(self) -> DataFrame:
        """(key, owner) for every line held by two documents or more; the smallest id owns it."""
        return (self.references.join(self.seen, "key", "left_semi").groupBy("key")
                .agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("owner"))
                .filter("n_docs > 1").drop("n_docs"))


def drop_repeated(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Add ``n_lines`` and ``n_dropped``, and take lines that an earlier document owns out of ``text``.

    ``docs`` has doc_id, text and perhaps ``carried``, which comes back unchanged.
    """
    lost = (index.references.join(index.repeated(), "key").filter(F.col("doc_id") != F.col("owner"))
            .groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("key").alias("lost")))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            lines = [t.split(b"\n") for t in texts]
            drop = [set(x or ()) for x in batch.column("lost").to_pylist()]
            kept = [[y for y in x if not d or line_key(y) not in d] for x, d in zip(lines, drop)]
            out = {c: batch.column(c) for c in names}
            out |= {"text": pa.array([b"\n".join(x) for x in kept], pa.binary()).cast(pa.string()),
                    "n_lines": pa.array([len(x) for x in lines], pa.int64()),
                    "n_dropped": pa.array([len(x) - len(y) for x, y in zip(lines, kept)], pa.int64())}
            yield pa.RecordBatch.from_pydict(out)

    schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return (docs.join(lost, docs["doc_id"] == lost["of"], "left").select(*names, "lost")
            .mapInArrow(run, schema))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """Index all documents and drop each repeated line from all but its first document.

    Returns ``doc_id``, ``text`` (kept lines joined by newlines), ``n_lines`` and ``n_dropped``
    for every input row; with ``carry``, also the whole input row as the struct ``carried``, without its text.

    A line counts if it has at least ten characters between its outer
    whitespace; the case of A-Z doesn't matter.  It stays, with all its
    repeats, in the document of the smallest id.  A null or empty text is one
    empty line.  Rows with the same id are one document.  Rows without an id
    keep all their lines.
    """
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("carried")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), *[rest] * carry)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    index = LineIndex(docs.sparkSession, 1 + size // SHARD_BYTES)
    index.insert(rows.select("doc_id", "text"))
    return drop_repeated(rows, index)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before, lines dropped and the hash of what is left of every row of ``documents``."""
    kept = dedup_lines(read(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
