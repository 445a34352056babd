"""Quality rules: text statistics and language-specific perplexity bands.

Character trigrams are counted by Spark over all texts of a language and
turned into a modified Kneser-Ney model by joins, so the model grows with the
corpus and its alphabets.  A text must not vouch for itself: a trigram counts
as often as the other texts hold it.  Texts are scored by the even mixture of
all languages' models, so a clean text that switches language stays likely.
The most frequent trigrams are looked up in sorted arrays, the rest by a join.
A document is rejected by the fixed rules, or when its perplexity lies outside
the band of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import Words, chunks, mix, read

# A trigram is one number: three code points of 21 bits.
CHAR_BITS = 21
# So many trigrams at most are held in memory, by tasks that count and tasks that look up.
COUNTED, FREQUENT = 1_000_000, 4_000_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A language with less than this share of all text is modelled together with the others like it.
LEAST_SHARE = 1 / 64
SMALL = "\x00small"
# A band reaches this many interquartile ranges below and above its language's median.
BAND_BELOW, BAND_ABOVE = 8.0, 3.0
# The interquartile range counts as this at least, so that texts of one kind don't leave a band without width.
LEAST_RANGE = 0.01
# Texts of fewer characters vary more: their band is wider by sqrt(this / length).
FULL_LENGTH = 2000

RULES_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, likeness long")


def _ascii() -> np.ndarray:
    """What each ASCII character counts as: whitespace is one gap, and any digit is as likely as another."""
    table = np.arange(128)
    table[9:14] = ord(" ")
    table[ord("0"):ord("9") + 1] = ord("0")
    return table


ASCII = _ascii()


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram ending at each character of each text, and where each text begins.

    Two gaps stand before every text, so its trigrams never depend on its
    neighbours; two more trigrams at a text's end cover its closing gaps.
    """
    plain = [t.decode("utf-8", "replace") for t in texts]
    data = np.frombuffer("  ".join(["", *plain, ""]).encode("utf-32-le"), dtype=np.uint32)
    c = np.where(data < 128, ASCII[np.minimum(data, 127)], data).astype(np.int64)
    codes = (c[:-2] << 2 * CHAR_BITS) | (c[1:-1] << CHAR_BITS) | c[2:]
    begins = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 2 for t in plain], out=begins[1:])
    return codes, begins


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, and the place of every code among them."""
    found = pa.array(codes).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def count_trigrams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, gram, n, texts): how often each trigram occurs, and in how many texts.

    A null language counts as ''.
    """
    def merged(parts: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(parts).group_by(["lang", "gram"]).aggregate([("n", "sum"), ("texts", "sum")])
        return found.select(["lang", "gram", "n_sum", "texts_sum"]).rename_columns(["lang", "gram", "n", "texts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch, texts in chunks(batches):
            langs = batch.column("lang").to_pylist()
            for name in set(langs):
                codes, begins = trigrams([t for t, x in zip(texts, langs) if x == name])
                inside = np.ones(len(codes), dtype=bool)
                inside[begins[1:] - 1] = False
                grams, at = _distinct(codes[inside])
                holder = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[inside]
                held, _ = _distinct(holder * len(grams) + at)
                parts.append(pa.table({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams,
                                       "n": np.bincount(at, minlength=len(grams)),
                                       "texts": np.bincount(held % len(grams), minlength=len(grams))}))
            if sum(map(len, parts)) > COUNTED:
                parts = [merged(parts)]
                if len(parts[0]) > COUNTED // 2:
                    yield from parts.pop().to_batches()
        if parts:
            yield from merged(parts).to_batches()

    rows = docs.select(F.col(text).cast("string").alias("text"),
                       F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"))
    parts = rows.mapInArrow(count, "lang string, gram long, n long, texts long")
    return parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _smooth(counts: DataFrame, *context: str) -> DataFrame:
    """Modified Kneser-Ney: replace ``n`` by ``own`` and ``rest``.

    ``own`` is a row's discounted share within its language and context, and
    ``rest`` the weight that the context leaves for the lower order.
    """
    times = counts.groupBy("lang").agg(*[F.greatest(F.count_if(F.col("n") == k), F.lit(1)).alias(f"n{k}")
                                         for k in range(1, 5)])
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    off = [F.least(F.greatest(k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}"), F.lit(0.1)), F.lit(0.9 * k))
           for k in (1, 2, 3)]
    group = Window.partitionBy("lang", *context)
    discounted = counts.join(F.broadcast(times), "lang").withColumn(
        "off", F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2]))
    total = F.sum("n").over(group)
    return discounted.select(*[c for c in counts.columns if c != "n"], ((F.col("n") - F.col("off")) / total).alias("own"),
                             (F.sum("off").over(group) / total).alias("rest"))


def train(counts: DataFrame) -> DataFrame:
    """(gram, n, value) for every trigram of :func:`count_trigrams`.

    ``value`` is the log10 probability of its last character after the first
    two, under the even mixture of all languages' models, of which there are 65 at most.
    """
    last, pair = F.lit((1 << CHAR_BITS) - 1), F.lit((1 << 2 * CHAR_BITS) - 1)
    counts = stored(counts.withColumns({
        "before": F.shiftright("gram", CHAR_BITS), "pair": F.col("gram").bitwiseAND(pair),
        "middle": F.shiftright(F.col("gram").bitwiseAND(pair), CHAR_BITS),
        "last": F.col("gram").bitwiseAND(last)}), "trigrams")
    sizes = stored(counts.groupBy("lang").agg(F.sum("n").alias("size")), "languages")
    small = sizes.filter(F.col("size") < LEAST_SHARE * (sizes.agg(F.sum("size")).first()[0] or 0))
    if small.count() > 1:
        pooled = counts.join(small.select("lang", F.lit(SMALL).alias("pool")), "lang", "left")
        counts = stored(pooled.groupBy(F.coalesce("pool", "lang").alias("lang"), *[c for c in counts.columns if c not in (
            "lang", "n", "texts")]).agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "trigrams")
    # What the other texts hold, for a text with an average share of the trigram.
    others = counts.withColumn("n", F.expr("n * (texts - 1) div texts")).filter("n > 0")
    pairs = others.groupBy("lang", "middle", "last", "pair").agg(F.count(F.lit(1)).alias("n"))
    single = _smooth(pairs.groupBy("lang", "last").agg(F.count(F.lit(1)).alias("n")))
    pairs = stored(_smooth(pairs, "middle"), "pairs")
    others = stored(_smooth(others.select("lang", "before", "gram", "n"), "before"), "smoothed-trigrams")
    single = stored(single, "characters")

    alphabet = max(counts.select("last").distinct().count(), 1)
    langs = (counts.select("lang").distinct().join(single.select("lang", "rest").distinct(), "lang", "left")
             .select("lang", (F.coalesce("rest", F.lit(1.0)) / alphabet).alias("p")))
    grams = counts.groupBy("gram", "before", "pair", "middle", "last").agg(F.sum("n").alias("n"))
    rows = grams.crossJoin(F.broadcast(langs))
    for table, context, key in ((single, None, "last"), (pairs, "middle", "pair"), (others, "before", "gram")):
        if context:
            rest = table.select("lang", context, "rest").distinct()
            rows = rows.join(rest, ["lang", context], "left").withColumn(
                "p", F.col("p") * F.coalesce("rest", F.lit(1.0))).drop("rest")
        rows = rows.join(table.select("lang", key, "own"), ["lang", key], "left").withColumn(
            "p", F.col("p") + F.coalesce("own", F.lit(0.0))).drop("own")
    return rows.groupBy("gram", "n").agg(F.log10(F.avg("p")).alias("value"))


def rule_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The fixed rules' statistics of every text (see :func:`quality`), and its ``likeness``.

    That is the smallest hash of its five-word windows, which copies share and near copies mostly do.
    """
    words = Words(texts)
    body = words.data
    inner = np.zeros(len(body) + 1, dtype=np.int64)
    np.cumsum((body & 0xC0) != 0x80, out=inner[1:])
    chars = np.append(0, np.cumsum(inner[words.ends] - inner[words.starts]))
    at, found = words.windows(words.hashes(), 5)
    holder = words.text_of()[at]
    likeness = np.zeros(len(texts), dtype=np.uint64)
    if len(at):
        begins = np.flatnonzero(np.append(True, holder[1:] != holder[:-1]))
        likeness[holder[begins]] = np.minimum.reduceat(found, begins)
    keys = found ^ mix(holder.astype(np.uint64) + np.uint64(1))
    _, group, times = np.unique(keys, return_inverse=True, return_counts=True)
    twice = at[times[group] > 1]
    cover = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    repeated = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    first = words.first
    return {"n_words": np.diff(first), "word_chars": np.diff(chars[first]),
            "n_symbols": np.array([len(t) - len(t.translate(None, b"#*$%&|<>")) for t in texts]),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
            "n_repeat_words": np.diff(repeated[first]), "likeness": likeness.view(np.int64)}


def score(docs: DataFrame, model: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns, the rule counts, length and ``log_ppl`` (log10 per character) of every text.

    ``model`` comes from :func:`train` over the same texts.
    """
    model = stored(model, "trigram-values")
    size, frequent = model.count(), model
    if size > FREQUENT:
        least = model.agg(F.percentile_approx("n", 1 - FREQUENT / size, 10_000)).first()[0]
        frequent = model.filter(F.col("n") > least)
    table = frequent.select("gram", "value").orderBy("gram").toArrow()
    # A last entry that no trigram equals gives every search a place.
    known = docs.sparkSession.sparkContext.broadcast(
        (np.append(table["gram"].to_numpy(), np.iinfo(np.int64).max), np.append(table["value"].to_numpy(), 0.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_grams, values = known.value
        for batch, texts in chunks(batches, "__text"):
            codes, begins = trigrams(texts)
            grams, at = _distinct(codes)
            place = np.searchsorted(known_grams, grams)
            met = known_grams[place] == grams
            sums = np.append(0, np.cumsum(np.where(met, values[place], 0.0)[at]))
            # The last trigram of a text is its second closing gap, which is not scored.
            total = sums[begins[1:] - 1] - sums[begins[:-1]]
            rare = ~met[at]
            rare[begins[1:] - 1] = False
            ends = np.append(0, np.cumsum(rare))[begins]
            out = {c: batch.column(c) for c in keep}
            out |= {c: pa.array(v, pa.int64()) for c, v in rule_counts(texts).items()}
            out |= {"length": pa.array(np.diff(begins) - 2), "total": pa.array(total),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[rare], pa.int64()))}
            yield pa.RecordBatch.from_pydict(out)

    rows = docs.select(*keep, F.col(text).cast("string").alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    scored = rows.mapInArrow(run, f"{kept}, {RULES_SCHEMA}, length long, total double, rare array<long>")
    if size > FREQUENT:
        scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "frequent-trigrams")
        more = (scored.select(F.col("row").alias("of"), F.explode("rare").alias("gram")).join(model, "gram")
                .groupBy("of").agg(F.sum("value").alias("more")))
        scored = (scored.join(more, scored["row"] == more["of"], "left")
                  .withColumn("total", F.col("total") + F.coalesce("more", F.lit(0.0))).drop("row", "of", "more"))
    return scored.withColumn("log_ppl", -F.col("total") / (F.col("length") + 1)).drop("total", "rare")


def quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
            lang: str = "lang") -> DataFrame:
    """Judge every document; one row per input row.

    Columns: ``doc_id``, ``lang`` ('' for null), ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words inside
    five-word windows found twice or more in the text), ``log_ppl``,
    ``lower`` and ``upper`` (the language's band), ``base_failed`` (fewer than 10
    words, or more than 20 % of words repeated) and ``kept``.

    A null text is empty and fails the word rule.  Repeated rows and ids are
    judged row by row; other input columns are ignored.  Copies and near copies
    count once for the band, so a text that fills most of a language doesn't narrow it.
    """
    model = train(count_trigrams(docs, text, lang))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"))
    scored = stored(score(rows, model, ["doc_id", "lang"]), "quality")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    judged = scored.withColumn("base_failed", failed)
    distinct = judged.filter(~F.col("base_failed")).groupBy("lang", "likeness").agg(F.min("log_ppl").alias("log_ppl"))
    bands = distinct.groupBy(F.col("lang").alias("of")).agg(
        F.percentile_approx("log_ppl", [0.25, 0.5, 0.75], 1000).alias("q"))
    return _apply_bands(judged, stored(bands, "bands"))


def _apply_bands(judged: DataFrame, bands: DataFrame) -> DataFrame:
    """Mark documents whose perplexity is far from their language's median.

    ``bands`` has the quartiles ``q`` of each language ``of`` which any document is measured by.
    """
    short = F.sqrt(F.greatest(F.lit(1.0), FULL_LENGTH / F.greatest(F.col("length"), F.lit(1))))
    middle, room = F.col("q")[1], short * F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(LEAST_RANGE))
    banded = judged.join(bands, judged["lang"] == bands["of"], "left").withColumns(
        {"lower": middle - BAND_BELOW * room, "upper": middle + BAND_ABOVE * room})
    inside = F.coalesce(F.col("log_ppl").between(F.col("lower"), F.col("upper")), F.lit(True))
    return banded.withColumn("kept", ~F.col("base_failed") & inside).drop("length", "likeness", "of", "q")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict for every row of ``documents``."""
    return quality(read(spark, root, "documents"))
