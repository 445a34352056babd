"""How differently the sources of a language use its words.

Every document becomes a sparse vector that counts the terms which at least ten
documents of its language hold.  Vectors are summed by language and source.
Two sources diverge by (p - q)^2 / (p + q), summed over terms, where p and q
are their smoothed shares of a term, in billionths.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import chunks, read

# Letters in lower case and all bytes beyond ASCII stay; the rest parts terms.
TERM_BYTES = bytes(c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
HELD_TERMS = 1_000_000
BLOCK_CELLS = 500_000
GROUP = ["lang", "source"]
SHARE = "1 + (cast({n} + 2 as decimal(20,0)) * 1000000000) div greatest({total} + 2 * terms, 1)"


def count_vector(text: bytes) -> Counter[bytes]:
    """How often a text has each of its terms."""
    return Counter(text.translate(TERM_BYTES).split())


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, n, in_lang): the summed count vectors of ``docs`` (lang, source, text).

    ``in_lang`` is the sum over all sources of the language.  A task adds up its
    documents' vectors before they are shuffled.  The vocabulary stays a table, so it may grow with
    the corpus; it has the terms that at least ``min_docs`` documents of a language hold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, Counter] = defaultdict(Counter)
        held: dict[tuple, Counter] = defaultdict(Counter)

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), n in sums.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.repeat(lang, len(n)), "source": pa.repeat(source, len(n)),
                    "term": pa.array(n, pa.binary()).cast(pa.string()), "n": pa.array(n.values(), pa.int64()),
                    "held": pa.array(map(held[lang, source].get, n), pa.int64())})
            sums.clear()
            held.clear()

        for batch, texts in chunks(batches):
            for text, *group in zip(texts, *[batch.column(c).to_pylist() for c in GROUP]):
                vector = count_vector(text)
                sums[*group].update(vector)
                held[*group].update(vector.keys())
            if sum(map(len, sums.values())) > HELD_TERMS:
                yield from summed()
        yield from summed()

    # Dealt by language and term, so that both steps below find their rows together.
    parts = docs.mapInArrow(run, "lang string, source string, term string, n long, held long").repartition("lang", "term")
    cells = parts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
    term = Window.partitionBy("lang", "term")
    cells = cells.select(*GROUP, "term", "n", F.sum("n").over(term).alias("in_lang"), F.sum("held").over(term).alias("held"))
    return cells.filter(F.col("held") >= min_docs).drop("held")


def _differ(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences of every two sources over one block of terms.

    A row without a term has a source's share of any term that it lacks.  Each
    source is set against all others as if they lacked every term, then
    corrected for the terms that they have.
    """
    cells = pa.Table.from_batches(list(batches)).sort_by("source")
    lacks = pc.is_null(cells["term"])
    lacking, cells = cells.filter(lacks), cells.filter(pc.invert(lacks))
    names, base = lacking["source"].combine_chunks(), lacking["share"].to_numpy()
    source = pc.index_in(cells["source"], names).to_numpy()
    term = cells["term"].combine_chunks().dictionary_encode()
    n_terms, term, share = len(term.dictionary), term.indices.to_numpy(), cells["share"].to_numpy()
    first = np.searchsorted(source, np.arange(len(names) + 1))
    for i, name in enumerate(names):
        own = np.full(n_terms, base[i])
        own[term[first[i]:first[i + 1]]] = share[first[i]:first[i + 1]]
        more = np.append(0, np.cumsum(_differ(own[term], share) - _differ(own[term], base[source])))
        level, n = np.unique(own, return_counts=True)
        value = (_differ(level[:, None], base) * n[:, None]).sum(axis=0) + more[first[1:]] - more[first[:-1]]
        others = np.flatnonzero(np.arange(len(names)) != i)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.repeat(lacking["lang"][0], len(others)), "source": pa.repeat(name, len(others)),
            "item": names.take(pa.array(others)), "value": value[others]})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, text: str = "text",
                      lang: str = "lang", source: str = "source") -> DataFrame:
    """Compare the words of all sources of a language with each other, and with the language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has every
    other source of the language, the most different first; part ``term`` the ``top`` terms that the
    source uses more than the language does.  Equals go by name.  All counts are exact.  A missing text,
    language or source counts as an empty one.  Sources without terms are compared, too; where no
    term is in ``min_docs`` documents, all differences are 0.
    """
    given = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for name, c in (("lang", lang), ("source", source), ("text", text))])
    groups = given.select(*GROUP).distinct()
    cells = stored(term_counts(given, min_docs), "term-counts")

    langs = cells.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = cells.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = stored(groups.join(langs, "lang", "left").join(totals, GROUP, "left")
                    .select(*GROUP, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("terms", "lang_total", "total")]),
                    "source-totals")
    shares = (cells.join(groups, GROUP)
              .select(*GROUP, "term", F.expr(SHARE.format(n="n", total="total")).alias("share"),
                      F.expr(SHARE.format(n="in_lang", total="lang_total")).alias("usual")))

    blocks = 1 + cells.count() // BLOCK_CELLS
    all_blocks = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    lacking = groups.select(*GROUP, F.explode(all_blocks).alias("block"),
                            F.lit(None).cast("string").alias("term"),
                            F.expr(SHARE.format(n="0", total="total")).alias("share"))
    dealt = shares.select(*GROUP, F.pmod(F.xxhash64("term"), F.lit(blocks).cast("long")).alias("block"), "term", "share")
    pairs = (dealt.union(lacking).groupBy("lang", "block")
             .applyInArrow(_pairs, "lang string, source string, item string, value long")
             .groupBy(*GROUP, "item").agg(F.sum("value").alias("value")))

    more = shares.filter("share > usual").select(*GROUP, F.col("term").alias("item"), F.expr(
        "(share - usual) * (share - usual) div (share + usual)").alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))

    def ranked(part: str, found: DataFrame) -> DataFrame:
        return found.select(*GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked("pair", pairs).union(ranked("term", more).filter(F.col("rank") <= top))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of ``documents`` in each language."""
    return source_divergence(read(spark, root, "documents"))
