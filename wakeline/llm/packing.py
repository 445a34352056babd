"""Packing of tokenised documents into training sequences: sum of squares.

A document goes, as it arrives, into one of the open windows.  An array counts
the open windows at each fill level.  The document takes the level that leaves the sum of
the squared counts smallest.  This keeps levels varied, so that later documents
find a window that they fill up exactly.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import chunks, read

LENGTH = 2048
END = 1
MOST_OPEN = 4096
ID_BYTES = 4
# How a text falls into parts before its tokens are looked up, and the marker that is one token.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKERS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file: lines of a token in base 64 and its id."""
    ranks = {b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=MARKERS)


@dataclass(slots=True)
class Piece:
    """Part of a document: its ids from number ``start`` on."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def n(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, n: int) -> tuple["Piece", "Piece"]:
        """The first ``n`` ids, and the others."""
        edge = n * ID_BYTES
        return (Piece(self.doc_id, self.start, self.ids[:edge], self.doc_tokens),
                Piece(self.doc_id, self.start + n, self.ids[edge:], self.doc_tokens))


class Windows:
    """Open windows by fill level."""

    def __init__(self, length: int):
        self.length = length
        self.clear()

    def clear(self) -> None:
        self.count = np.zeros(self.length + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(self.length + 1)]

    def level_for(self, n: int) -> int:
        """The level at which ``n`` more ids leave the smallest sum of squared counts; 0: a new window."""
        before = self.count[:self.length - n + 1]
        left = np.where(before > 0, 1 - 2 * before, np.iinfo(np.int64).max // 2)
        left[0] = 0
        come = 2 * self.count[n:] + 1
        come[-1] = 0                # a full window is no longer open
        change = left + come
        return len(change) - 1 - int(change[::-1].argmin())      # of equals, the fullest

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put in a piece of at most a window's length; yields the window if that fills it."""
        level = self.level_for(piece.n)
        window = [piece]
        if level:
            self.count[level] -= 1
            window = self.open[level].pop() + window
        yield from self.keep(window, level + piece.n)

    def keep(self, window: list[Piece], level: int) -> Iterator[list[Piece]]:
        if level == self.length:
            yield window
        else:
            self.count[level] += 1
            self.open[level].append(window)

    def pour(self) -> Iterator[list[Piece]]:
        """Fill the fullest windows from the emptiest ones, cutting pieces; one at most stays open."""
        left = [piece for level in reversed(self.open) for window in level for piece in window]
        self.clear()
        window, free = [], self.length
        for piece in left:
            while piece.n >= free:
                head, piece = piece.cut(free)
                yield window + [head]
                window, free = [], self.length
            if piece.n:
                window.append(piece)
                free -= piece.n
        if window:
            yield from self.keep(window, self.length - free)

    def close(self) -> Iterator[list[Piece]]:
        """Empty all windows.  The last ids form sequences whose lengths are powers of two."""
        yield from self.pour()
        left = [piece for level in self.open for window in level for piece in window]
        total = sum(piece.n for piece in left)
        while total:
            free = 1 << total.bit_length() - 1
            total -= free
            window = []
            while free:
                head, rest = left.pop(0).cut(free)
                window.append(head)
                free -= head.n
                if rest.n:
                    left.insert(0, rest)
            yield window


def sequences(pieces: Iterator[Piece], length: int) -> Iterator[list[Piece]]:
    """Pack whole documents: full windows of long ones first, the rest by sum of squares."""
    windows = Windows(length)
    for piece in pieces:
        while piece.n > length:
            head, piece = piece.cut(length)
            yield [head]
        yield from windows.place(piece)
        if windows.count.sum() > MOST_OPEN:
            yield from windows.pour()
    yield from windows.close()


COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pack the ids of every text, each followed by the id ``end``, into sequences of ``length`` ids.

    ``tokenizer`` is the path of a rank file, read where the job starts.  Returns one row per piece of a document: ``start`` (ids of the document
    before it), ``ids`` (little-endian 32-bit integers), ``doc_tokens`` (all ids of the
    document) and its place, ``sequence_id`` and ``offset``.  Each task packs the rows
    that it reads, so nothing is shuffled.  Its last sequences may be shorter, with a power of two of ids;
    none needs padding.  A null or empty text has only the id ``end``.  Repeated
    rows are packed each; a null id stays null.
    """
    vocabulary = Path(tokenizer).read_text(encoding="ascii")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    last = np.array([end], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoding(vocabulary)
        first = TaskContext.get().partitionId() << 33
        id_type = pa.null()

        def documents() -> Iterator[Piece]:
            nonlocal id_type
            for batch, texts in chunks(batches):
                id_type = batch.schema.field("doc_id").type
                for key, body in zip(batch.column("doc_id").to_pylist(), texts):
                    text = body.decode(errors="replace")
                    ids = words.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + last
                    yield Piece(key, 0, ids, len(ids) // ID_BYTES)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], COLUMNS)

        out: list[tuple] = []
        for number, window in enumerate(sequences(documents(), length)):
            offset = 0
            for piece in window:
                out.append((piece.doc_id, piece.start, piece.n, piece.ids, piece.doc_tokens, first + number, offset))
                offset += piece.n
            if len(out) >= 1000:
                yield table(out)
                out = []
        if out:
            yield table(out)

    kinds = [rows.schema["doc_id"].dataType.simpleString(), "long", "long", "binary", "long", "long", "long"]
    return rows.mapInArrow(run, ", ".join(f"{c} {k}" for c, k in zip(COLUMNS, kinds)))


def document_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of ``documents`` lies in the packed sequences, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack(read(spark, root, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
