"""Language-model scoring with a weighted backoff automaton.

The states of the automaton are the words of the training texts, plus a root.
From a word's state an arc leads over every word that followed it in training;
a failure arc leads to the root for everything else, and the root has an arc for
every word.  Reading a text from left to right moves from state to state and adds
up the weights.  An arc's probability includes that of failing and meeting the same word
at the root, so the probabilities of all words add up to one in every state.

The automaton of a large corpus fits no single machine, so no one ever holds it:
texts are grouped into parcels of about 16 MB, a parcel asks for the counts of just the
n-grams it contains, and these requests are also what the counts are made of.  All parcels
first add up what the failure weights are learned from, then each reads its texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .words import Words, mix, read

PARCEL_BYTES = 16 << 20
BUCKET_TOKENS = 2 << 20
# Failure arcs share a weight among states of similar counts: class k has counts below 4**k.
CLASSES = 16
END = np.uint64(0x9E3779B97F4A7C15)

REQUEST = "ngram int, bucket long, parcel long, grams binary, counts binary"
ANSWER = "parcel long, ngram int, bucket long, counts binary"
LEARNED = "taken array<long>, failed array<long>, tokens long, types long"
SCORES = "doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _Parcel:
    """Tokens of a parcel's texts (words, then one end each) with their n-grams."""

    def __init__(self, table: pa.Table):
        texts = [(t or b"").lower() for t in table["text"].cast(pa.large_binary()).to_pylist()]
        words = Words(texts)
        self.tokens = np.insert(words.hashes(), words.first[1:], END)
        self.begin = words.first + np.arange(len(words.first))
        lengths = np.diff(self.begin)
        self.train = np.repeat(~table["held_out"].to_numpy().astype(bool), lengths)
        # A text starts in the state that the end of the text before leads to.
        self.history = np.append(END, self.tokens[:-1])
        pairs = mix(mix(self.history) + self.tokens)
        self.grams, self.place = zip(*(np.unique(x, return_inverse=True) for x in (self.tokens, pairs)))


def _packed(numbers: np.ndarray) -> bytes:
    """Counts in the narrowest unsigned type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"u{len(data) // max(n, 1) or 1}").astype(np.int64)


def _requests(texts: DataFrame, bits: int) -> DataFrame:
    """For each parcel and bucket, the parcel's n-grams with their training counts."""
    edges = (np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []

    def run(key: tuple, table: pa.Table) -> pa.Table:
        parcel, rows = _Parcel(table), []
        for ngram, grams, place in zip((1, 2), parcel.grams, parcel.place):
            counts = np.bincount(place[parcel.train], minlength=len(grams))
            cuts = [0, *np.searchsorted(grams, edges), len(grams)]
            rows += [(ngram, bucket, key[0].as_py(), grams[a:b].tobytes(), _packed(counts[a:b]))
                     for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        columns = [list(x) for x in zip(*rows)]
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)],
                        names=["ngram", "bucket", "parcel", "grams", "counts"])

    return texts.groupBy("parcel").applyInArrow(run, REQUEST)


def _answers(requests: DataFrame) -> DataFrame:
    """Corpus-wide counts of each parcel's n-grams, in the order it asked for them.

    Parcel -1 gets the number of distinct training words of each bucket.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        grams = [np.frombuffer(g, dtype=np.uint64) for g in table["grams"].to_pylist()]
        counts = [_unpacked(c, len(g)) for c, g in zip(table["counts"].to_pylist(), grams)]
        distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(place, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)
        found = np.split(total[place], np.cumsum([len(g) for g in grams])[:-1])
        parcels, answers = table["parcel"].to_pylist(), [_packed(x) for x in found]
        if key[0].as_py() == 1:
            parcels.append(-1)
            answers.append(np.array([(total > 0).sum()], dtype=np.uint64).tobytes())
        n = len(parcels)
        return pa.table({"parcel": pa.array(parcels, pa.int64()), "ngram": pa.array([key[0].as_py()] * n, pa.int32()),
                         "bucket": pa.array([key[1].as_py()] * n, pa.int64()), "counts": pa.array(answers, pa.binary())})

    return requests.groupBy("ngram", "bucket").applyInArrow(run, ANSWER)


def _walk(parcel: _Parcel, answer: pa.Table, bits: int) -> tuple[np.ndarray, ...]:
    """Training counts met at each token: the word's, its pair's with the word before, the state's; and the state's class."""
    answer = answer.sort_by([("ngram", "ascending"), ("bucket", "ascending")])
    ngram, counts = answer["ngram"].to_numpy(), answer["counts"].to_pylist()
    word, pair = (np.concatenate([
        _unpacked(c, n) for c, n in zip((c for c, k in zip(counts, ngram) if k == order), _sizes(grams, bits))])[place]
        for order, grams, place in zip((1, 2), parcel.grams, parcel.place))
    state = np.append(word[parcel.begin[1] - 1], word[:-1])
    return word, pair, state, np.minimum((np.frexp(state)[1] + 1) // 2, CLASSES - 1)


def _learned(texts: DataFrame, answers: DataFrame, bits: int) -> DataFrame:
    """One row with what the weights depend on, as one array: arcs ``taken`` and ``failed`` by class of
    state when a training text meets a model without itself, training tokens, and distinct words.
    """
    def run(table: pa.Table, answer: pa.Table) -> pa.Table:
        taken = failed = np.zeros(CLASSES, dtype=np.int64)
        tokens = types = 0
        if table.num_rows:
            parcel = _Parcel(table)
            _, pair, _, classes = _walk(parcel, answer, bits)
            taken, failed = (np.bincount(classes[parcel.train & met], minlength=CLASSES) for met in (pair > 1, pair == 1))
            tokens = int(parcel.train.sum())
        else:
            types = sum(int(np.frombuffer(c, dtype=np.uint64)[0]) for c in answer["counts"].to_pylist())
        return pa.table({"taken": [taken.tolist()], "failed": [failed.tolist()], "tokens": [tokens], "types": [types]})

    rows = texts.groupBy("parcel").cogroup(answers.groupBy("parcel")).applyInArrow(run, LEARNED)
    parts = [F.element_at(c, k + 1) for c in ("taken", "failed") for k in range(CLASSES)] + [F.col("tokens"), F.col("types")]
    return rows.agg(F.array(*[F.coalesce(F.sum(x), F.lit(0)) for x in parts]).alias("learned"))


def _traverse(texts: DataFrame, answers: DataFrame, bits: int) -> DataFrame:
    """Read every text through its parcel's part of the automaton; each answer carries what was ``learned``."""
    schema = SCORES.format(kind=texts.schema["doc_id"].dataType.simpleString())

    def run(table: pa.Table, answer: pa.Table) -> pa.Table:
        parcel, n_texts = _Parcel(table), table.num_rows
        word, pair, state, classes = _walk(parcel, answer, bits)
        text = np.repeat(np.arange(n_texts), np.diff(parcel.begin))
        *arcs, train, types = answer["learned"][0].as_py()
        taken, failed = np.reshape(arcs, (2, CLASSES))
        fail = ((failed + 0.5) / (failed + taken + 1))[classes]
        root = (word + 0.5) / (train + 0.5 * (types + 1))
        along = np.where(state > 0, (1 - fail) * pair / np.maximum(state, 1) + fail * root, root)
        base, score = (np.bincount(text, weights=np.log10(x), minlength=n_texts) for x in (root, along))
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": np.diff(parcel.begin),
                         "n_known": np.bincount(text[word > 0], minlength=n_texts),
                         "train_tokens": np.full(n_texts, train), "base_score": base, "score": score})

    return texts.groupBy("parcel").cogroup(answers.groupBy("parcel")).applyInArrow(run, schema)


def _sizes(grams: np.ndarray, bits: int) -> np.ndarray:
    """How many of a parcel's n-grams lie in each bucket that has any."""
    bucket = grams >> np.uint64(64 - bits) if bits else np.zeros(len(grams), dtype=np.uint64)
    return np.unique(bucket, return_counts=True)[1]


def score(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a bigram model of those not held out.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed
    word frequencies alone) and ``score`` (the automaton).  A-Z count as a-z.
    A null text is empty: one end.  Repeated rows count and score row by row.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    parcels = 1 + size // PARCEL_BYTES
    bits = (size // (6 * BUCKET_TOKENS)).bit_length()
    texts = docs.select(
        F.pmod(F.xxhash64(doc_id, text), F.lit(parcels)).alias("parcel"), F.col(doc_id).alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"))
    answers = _answers(_requests(texts, bits))
    # A subquery, not a job of its own: the plan then shuffles texts and n-grams once for both.
    learned = _learned(texts, answers, bits).scalar()
    asked = answers.filter("parcel >= 0").withColumn("learned", learned)
    return stored(_traverse(texts, asked, bits), "scores")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every row of ``documents``; a fifth of them, by id, is held out of training."""
    docs = read(spark, root, "documents")
    return score(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
