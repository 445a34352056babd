"""Corpus operators on rows without an id, repeated ids, many languages and crowded texts."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wakeline.llm import decontamination, passages, quality, scoring, secret_scan

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("r", "n", "sel", "", "dom")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_only_documents_that_lose_all_words_go(spark):
    """Made-up documents that keep one word, only blanks, and nothing of themselves."""
    line = "A line that several documents share"
    rows = [(1, line), (2, f"{line}\nmade"), (3, f"{line}\n \n\t"), (4, line), (5, " \n"), (6, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert set(got) == {1, 2, 5, 6} and (got[1], got[2]) == (line, "made")


def test_repeated_passages_with_shared_ids(spark):
    """Made-up texts of which some share an id, are repeated whole or have no id."""
    rng = random.Random(6)
    shared = prose(rng, 30)
    rows = [(i % 7, f"{prose(rng, rng.randint(0, 20))} {shared if i % 3 else ''} {prose(rng, 3)}") for i in range(30)]
    rows += [rows[4], (9, None), (9, ""), (None, shared), (None, rows[0][1])]
    got = sorted((str(r["doc_id"]), r["text"]) for r in passages.drop_repeats(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect())
    seen, want = set(), [("None", " ".join(t.split())) for i, t in rows if i is None]
    for i, text in sorted((i, (t or "").encode()) for i, t in rows if i is not None):
        w = text.split()
        drop = [False] * len(w)
        for at in range(len(w) - 19):
            if tuple(w[at:at + 20]) in seen:
                drop[at:at + 20] = [True] * 20
            seen.add(tuple(w[at:at + 20]))
        want.append((str(i), b" ".join(x for x, d in zip(w, drop) if not d).decode()))
    assert got == sorted(want)


def test_secrets_match_plain_search_row_by_row(spark):
    """Made-up credentials in rows that share an id or have none; positions as a plain search finds them."""
    rng = random.Random(9)
    parts = ["token: ", "abcdef1", "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, " ", "é", "\n", "api_key='", "zz", "secret=x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(60)]
    live = "Xy7" * 9
    rows = [(None if i % 3 else i % 4, t, "a") for i, t in enumerate(texts)] + [(None, f"one {live}", "b"), (None, "none", "b")]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, source string"), repository="text")
    got = sorted((str(r["doc_id"]), r["spans"], r["added"]) for r in found.select(
        "doc_id", secret_scan.listed("base").alias("spans"), secret_scan.listed("added").alias("added")).collect())
    want = []
    for i, text, _ in rows:
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
                 for rank, (kind, pattern, group, least) in enumerate(secret_scan.BASE_KINDS)
                 for m in re.finditer(pattern.replace(r"\\x20", " "), text) if len(m[group]) >= least]
        want.append((str(i), ",".join(s for *_, s in sorted(spans))))
    assert [x[:2] for x in got] == sorted(want)
    assert [x for _, _, x in got if x] == [f"token:4:{4 + len(live)}"]


def test_a_text_with_very_many_secrets(spark):
    text = " ".join(f"{i:024x}" for i in range(32_000))       # made up for the test
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    began = time.monotonic()
    found = secret_scan.scan(docs).select(F.size("base"), F.element_at("base", -1)["end"]).first()
    assert tuple(found) == (32_000, len(text)) and time.monotonic() - began < 30


def test_very_many_languages(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 40), f"l{i % 2000}" if i % 2 else "en") for i in range(6000)]
    judged = quality.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert judged.count() == 6000 and judged.filter("lang = 'en' and kept").count() > 2900


def test_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "two words"), (None, None)], "doc_id long, text string")
    for r in scoring.score(docs, F.lit(True)).collect():
        assert (r["train_tokens"], r["n_known"]) == (0, 0) and r["base_score"] == pytest.approx(0)


def test_leaks_of_items_that_share_phrases(spark):
    # Made-up test questions: all start with the same phrase, and item 2 has two texts.
    phrase = "which of the following words is the right answer to this"
    tails = {1: "red fox in a box", 2: "green bird on a high roof", 3: "old map of the sea"}
    items = spark.createDataFrame([(i, f"{phrase} {t}") for i, t in tails.items()] * 2 + [(2, "six words of quite another text")],
                                  "item_id int, text string")
    docs = spark.createDataFrame(
        [(1, f"Start {phrase} nothing else"), (2, f"a b {phrase} {tails[1]} c d"), (2, f"a b {phrase} {tails[1]} c d"),
         (3, f"{phrase} {tails[2]} six words of quite another text"), (None, f"{phrase} {tails[3]}"), (4, None)],
        "doc_id int, text string")
    got = decontamination.find_items(docs, items).select("doc_id", "item_id", "containment").collect()
    assert sorted(map(tuple, got)) == [(2, 1, 1.0), (3, 2, 1.0)]
