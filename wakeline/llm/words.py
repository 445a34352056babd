"""Words of many texts at once, as positions in one byte buffer.

A word is a maximal run of bytes other than ASCII whitespace (space and
``\\t \\n \\v \\f \\r``).  Tasks that need every word of a large corpus work on
these arrays instead of one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path

CHUNK_BYTES = 1 << 20
_LONG_WORD = 64
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One text table of a data root."""
    return spark.read.parquet(table_path(root, name))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POSITION = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text.

    Yields the rows with their texts as UTF-8 bytes; a null text is empty.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        held = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = held[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(held, before + size, side="right")))
            yield (batch.slice(begin, end - begin),
                   [t or b"" for t in column.slice(begin, end - begin).to_pylist()])
            begin = end


class Words:
    """The words of ``texts``: word ``w`` is ``data[starts[w]:ends[w]]``.

    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + bytes(9), dtype=np.uint8)
        body = self.data[:-9]
        gap = np.ones(len(body) + 2, dtype=bool)
        gap[1:-1] = (body == 32) | ((body >= 9) & (body <= 13))
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        begins = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
        self.first = np.searchsorted(self.starts, begins)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, eight bytes at a time."""
        blocks = np.ndarray((len(self.data) - 8,), dtype="<u8", buffer=self.data, strides=(1,))
        left = self.ends - self.starts
        out = mix(left.astype(np.uint64))
        live, at = np.flatnonzero(left <= _LONG_WORD), self.starts
        while len(live):
            block = blocks[at[live]] & _KEEP[np.minimum(left[live], 8)]
            out[live] = mix(out[live] ^ block)
            left, at = left - 8, at + 8
            live = live[left[live] > 0]
        for w in np.flatnonzero(self.ends - self.starts > _LONG_WORD):
            out[w] = xxhash.xxh64_intdigest(self.data[self.starts[w]:self.ends[w]].tobytes())
        return out

    def text_of(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``n`` words within one text: its first word and its hash."""
        found = run_hashes(hashes, n)
        at = np.arange(len(found))
        whole = at + n <= np.repeat(self.first[1:], np.diff(self.first))[:len(found)]
        return at[whole], found[whole]


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words, across texts too."""
    total = len(hashes) - n + 1
    if total <= 0:
        return np.zeros(0, dtype=np.uint64)
    acc = hashes[:total] * _POSITION[0]
    for j in range(1, n):
        acc += hashes[j:total + j] * _POSITION[j]
    return mix(acc)
