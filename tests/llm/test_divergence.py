"""Source divergence against a direct computation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wakeline.llm import divergence


def expected(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    held, counts, groups = {}, {}, {}
    for text, lang, source in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.setdefault(lang or "", set()).add(source or "")
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def differ(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        share = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in share.items():
            pairs = [(-sum(differ(p[t], q[t]) for t in kept), o) for o, q in share.items() if o != s]
            more = [(-differ(p[t], usual[t]), t) for t in kept if counts[lang, s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, s, part, item, -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made up for the test: common and rare words, joined by odd marks, with missing values."""
    rng = random.Random(8)
    words = ["Boat", "boat", "lane", "wave", "Ünder", "ünder", "艇", "start", "motor", "o'clock", "x1y", "rare"]
    out = [(rng.choice([" ", "\x00", "[", "-"]).join(rng.choices(words, range(1, 13), k=rng.randint(0, 30))),
            rng.choice(["en", "de", None, "a\x00b"]), rng.choice(["s1", "s2", "S1", None])) for _ in range(200)]
    return out + [(None, "en", "empty"), ("", "fr", "s1"), ("alone", "fr", "s2")] + [("wave " * 50, "en", "s1")] * 3


def test_matches_direct_computation(spark, rows, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 20)
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit("clash"))
    got = divergence.source_divergence(docs.repartition(3), 10, 5).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, 10, 5)


def test_too_few_documents_for_any_term(spark, rows):
    docs = spark.createDataFrame(rows[:6], "text string, lang string, source string")
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == expected(rows[:6], 10, 10)
    assert divergence.source_divergence(docs.filter(F.lit(False))).count() == 0
