"""Packed sequences: every id once, in order, without padding."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wakeline.llm import packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole() -> Tokenizer:
    """The same vocabulary in another library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made up for the tests: words, odd white space and marks, empty and long texts."""
    rng = random.Random(11)
    parts = ["boat", " ", "  ", "\n", "\n\n", "\t", " the", "'s", "3", "!?", "é", "　", "\xa0", "\x1c", " ",
             "艇", "<|endoftext|>", " \r\n ", "🚤", "water"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 400)))) for i in range(120)]
    return rows + [(500, None), (501, ""), (502, "lane " * 9000), (502, "again"), (None, "no id"), (503, "x" * 5000)]


def test_tokens_are_those_of_the_vocabulary(texts, whole):
    words = packing.encoding(Path(RANKS).read_text())
    for _, text in texts:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert words.encode_to_numpy(text or "", allowed_special="all").tolist() == ids


@pytest.mark.parametrize("most_open", [4096, 5])
def test_every_id_lies_in_one_sequence(spark, texts, whole, monkeypatch, most_open):
    monkeypatch.setattr(packing, "MOST_OPEN", most_open)
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("length", F.lit("clash")).repartition(2)
    rows = packing.pack(docs, RANKS, length=256).collect()
    want = sorted(whole.encode(t or "", add_special_tokens=False).ids + [1] for _, t in texts)
    pieces: dict = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        pieces.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    got = []
    for (_, n), held in pieces.items():
        ids = []
        for start, part in sorted(held):
            assert start == len(ids)
            ids += part
        assert len(ids) == n
        got.append(ids)
    assert sorted(got) == want
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        end = 0
        for offset, n in sorted(held):
            assert offset == end
            end += n
        assert end <= 256 and end & (end - 1) == 0


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_a_document_takes_the_level_with_the_smallest_sum_of_squares():
    rng = random.Random(2)
    windows, length = packing.Windows(12), 12
    for i in range(300):
        n = rng.randint(1, 12)
        count = windows.count.tolist()

        def after(level: int) -> int:
            new = count.copy()
            new[level] -= level > 0
            new[level + n] += level + n < length
            return sum(c * c for c in new)

        allowed = [h for h in range(length - n + 1) if h == 0 or count[h]]
        assert after(windows.level_for(n)) == min(map(after, allowed))
        list(windows.place(packing.Piece(i, 0, bytes(4 * n), n)))
    assert windows.count.tolist() == [len(held) for held in windows.open]
