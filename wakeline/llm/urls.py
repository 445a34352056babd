"""URL filter: host rules first, gradient-boosted trees for the rest.

Rules allow or block hosts with their subdomains, down to a path.  The URLs
they judge are the labelled examples of a model of how URLs look: length,
depth, share of digits, entropy, parameters and how common their suffix is.  It
decides about every URL that no rule fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .words import read

# (host, path, verdict): fits the host and its subdomains where the path starts so.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# The trees learn from this many labelled URLs at most, those of the smallest hash.
SAMPLE = 20_000
FEATURES = ["length", "host_length", "depth", "labels", "digits", "hyphens", "parameters", "fragment",
            "entropy", "path_digits", "suffix_urls", "suffix_hosts"]


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return pages.withColumn("rest", rest).withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1)}).drop("rest")


def by_rule(rules: list[tuple[str, str, str]], value) -> Column:
    """``value(host, path, verdict)`` of the longest rule that fits; null if none does."""
    def fits(host: str, path: str) -> Column:
        own = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        return own & F.startswith(F.col("path"), F.lit(path))

    ordered = sorted(rules, key=lambda r: len(r[0]) + len(r[1]))
    return reduce(lambda rest, r: F.when(fits(r[0], r[1]), F.lit(value(*r))).otherwise(rest),
                  ordered, F.lit(None).cast("string"))


def with_features(pages: DataFrame) -> DataFrame:
    """Add the lexical features of ``url`` and how many URLs and hosts share its suffix."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def share(text: Column, signs: str) -> Column:
        return F.regexp_count(text, F.lit(signs)) / F.greatest(F.length(text), F.lit(1))

    signs = F.array_distinct(F.split(url, ""))
    chance = F.transform(signs, lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(chance, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    pages = pages.withColumn("suffix", F.substring_index("host", ".", -1)).withColumns({
        "length": F.length(url), "host_length": F.length("host"),
        "depth": F.regexp_count("path", F.lit("/[^/]")), "labels": F.regexp_count("host", F.lit("[^.]+")),
        "digits": share(url, "[0-9]"), "hyphens": F.regexp_count("host", F.lit("-")),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")), "fragment": url.contains("#").cast("int"),
        "entropy": entropy, "path_digits": share(F.col("path"), "[0-9]")})
    suffixes = pages.groupBy(F.col("suffix").alias("ending")).agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_urls"),
        F.log1p(F.approx_count_distinct("host")).alias("suffix_hosts"))
    return pages.join(suffixes, pages["suffix"] == suffixes["ending"]).drop("ending", "suffix")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, page_id: str = "page_id",
          url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row.

    A null or empty URL has an empty host and path, and is judged by the model
    like any other.  If the rules label no URL, or all alike, there is nothing to
    learn, and the rest is allowed, or judged as they are.
    """
    rules = RULES if rules is None else rules
    rows = with_parts(pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url")))
    rows = rows.withColumns({"rule": by_rule(rules, lambda host, path, _: host + path),
                             "known": by_rule(rules, lambda host, path, verdict: verdict)})
    rows = stored(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(rows))
                  .withColumn("label", (F.col("known") == "block").cast("double")), "urls")
    # Each URL counts once, or one with many rows could fill the sample.
    labelled = rows.filter("label is not null")
    chosen = labelled.select("url").distinct().orderBy(F.xxhash64("url"), "url").limit(SAMPLE)
    sample = labelled.join(F.broadcast(chosen), "url").dropDuplicates(["url"]).select("label", "features")
    seen = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(seen) == 2:
        model = GBTClassifier(maxIter=15, maxDepth=4, seed=7).fit(stored(sample, "labelled-urls"))
        rows = model.transform(rows)
    else:
        rows = rows.withColumn("prediction", F.lit(seen[0] if seen else 0.0))
    verdict = F.coalesce("known", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return judge(read(spark, root, "pages"))
