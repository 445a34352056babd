"""Language-model scores against a model kept in plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wakeline.llm import scoring


class Model:
    """A bigram model of token lists; a text starts in the state that an end leads to."""

    def __init__(self, texts: list[list[str]]):
        pairs = [(h, w) for t in texts for h, w in zip(["</s>", *t], t)]
        self.words, self.pairs = Counter(w for _, w in pairs), Counter(pairs)
        met = Counter((self.kind(h), self.pairs[h, w] > 1) for h, w in pairs)
        self.fail = {k: (met[k, False] + 0.5) / (met[k, False] + met[k, True] + 1) for k in range(20)}

    def kind(self, state: str) -> int:
        return next(k for k in range(20) if self.words[state] < 4 ** k)

    def root(self, word: str) -> float:
        return (self.words[word] + 0.5) / (self.words.total() + 0.5 * (len(self.words) + 1))

    def follows(self, state: str, word: str) -> float:
        if not self.words[state]:
            return self.root(word)
        fail = self.fail[self.kind(state)]
        return (1 - fail) * self.pairs[state, word] / self.words[state] + fail * self.root(word)


def test_scores_equal_a_dictionary_model(spark, monkeypatch):
    # Made-up word salad, with repeated rows, rows without an id and texts without words.
    rng = random.Random(4)
    texts = [" ".join(rng.choices("ab cd ef gh ij kl mn".split(), [30, 20, 9, 5, 3, 2, 1], k=rng.randrange(30)))
             for _ in range(150)] + [None, "", " \n", "never seen words", "AB Cd"]
    rows = [(i if i % 9 else None, i % 4 == 1, t) for i, t in enumerate(texts)]
    rows += rows[:3]
    tokens = [[*(t or "").lower().split(), "</s>"] for _, _, t in rows]
    model = Model([t for t, row in zip(tokens, rows) if not row[1]])
    for state in [*model.words, "unseen"]:
        assert math.fsum(model.follows(state, w) for w in [*model.words, "unseen"]) == pytest.approx(1)

    monkeypatch.setattr(scoring, "PARCEL_BYTES", 1_000)
    monkeypatch.setattr(scoring, "BUCKET_TOKENS", 50)
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")
    got = [tuple(r) for r in scoring.score(docs, F.col("held_out"))
           .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect()]
    want = [(i, held, len(t), sum(w in model.words for w in t), model.words.total(),
             sum(math.log10(model.root(w)) for w in t),
             sum(math.log10(model.follows(h, w)) for h, w in zip(["</s>", *t], t)))
            for (i, held, _), t in zip(rows, tokens)]

    def order(row: tuple) -> tuple:
        return row[0] is None, row[0] or 0, row[1], round(row[6], 6)

    for a, b in zip(sorted(got, key=order), sorted(want, key=order), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])
