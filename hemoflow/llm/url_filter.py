"""URL filter: rules by host and path, and boosted trees for all other URLs.

A rule names a host and the beginning of a path.  It fits that host and its
subdomains, and the longest fitting rule decides.  URLs without a rule are
judged by gradient-boosted trees on lexical features: lengths, depth, shares of
digits and hyphens, entropy of the characters, number of parameters, and how
often labelled URLs with the same host suffix are blocked.

The trees learn from labelled URLs, of which a bounded sample is used
(``max_labelled``).  Everything else is a projection over the pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ("length", "host_length", "path_length", "labels", "depth", "digits", "hyphens",
            "entropy", "parameters", "suffix_blocked", "domain_blocked")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The (verdict, rule) of the longest of ``rules`` (verdict, host, path) that fits, or null."""
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                      F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule")))
               for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<verdict:string,rule:string>")


def _entropy(text: Column) -> Column:
    """Bits for each character."""
    chars = F.split(text, "")
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / size
    return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s - F.when(
        share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the lexical features to columns url, host and path; a null url counts as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.select(
        "*", F.length(url).cast("double").alias("length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        count(F.col("host"), r"\.").alias("labels"), count(F.col("path"), "/").alias("depth"),
        (count(url, "[0-9]") / size).alias("digits"), (count(url, "-") / size).alias("hyphens"),
        _entropy(url).alias("entropy"), count(query, "=").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
        F.substring_index("host", ".", -2).alias("domain"))


class UrlModel:
    """Boosted trees with the statistics of host suffixes that they read."""

    def __init__(self, trees, suffixes: dict[str, DataFrame], prior: float):
        self.trees, self.suffixes, self.prior = trees, suffixes, prior

    def vectors(self, urls: DataFrame) -> DataFrame:
        rows = lexical_features(urls)
        for name, table in self.suffixes.items():
            rows = (rows.join(F.broadcast(table), name, "left")
                    .fillna(self.prior, [f"{name}_blocked"]))
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with url, host and path) and the column ``blocked``, 1.0 or 0.0."""
        keep = urls.columns
        if self.trees is None:
            return urls.withColumn("blocked", F.lit(float(self.prior > 0.5)))
        return self.trees.transform(self.vectors(urls)).select(
            *keep, F.col("prediction").alias("blocked"))


def fit(labelled: DataFrame, max_labelled: int = MAX_LABELLED, rounds: int = 12,
        depth: int = 4) -> UrlModel:
    """Learn from columns url, host, path and blocked (1 or 0).  With labels of
    one kind the model repeats it; without any it allows everything."""
    share = min(1.0, max_labelled / max(labelled.count(), 1))
    sample = (labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("blocked"))
              .where(F.pmod(F.xxhash64("url", F.lit("url")), F.lit(1 << 30)) < int(share * (1 << 30)))
              .checkpoint())
    prior = sample.agg(F.avg("blocked")).first()[0] or 0.0
    suffixes = {name: sample.groupBy(F.substring_index("host", ".", -parts).alias(name)).agg(
        ((F.sum("blocked") + 10 * prior) / (F.count(F.lit(1)) + 10)).alias(f"{name}_blocked"))
        for name, parts in (("suffix", 1), ("domain", 2))}
    model = UrlModel(None, suffixes, prior)
    if 0 < prior < 1:
        trees = GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=depth, seed=0)
        model.trees = trees.fit(model.vectors(sample).select("features", "blocked"))
    return model


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]],
                labelled: DataFrame | None = None) -> DataFrame:
    """page_id, url, host, path, rule and verdict (allow or block) of every page.

    ``labelled`` has columns url and blocked; without it, the URLs that a rule
    decides are the labelled ones, so that the rest is judged alike.
    """
    def parts(df: DataFrame) -> DataFrame:
        return df.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})

    found = longest_rule(F.col("host"), F.col("path"), rules)
    urls = parts(pages.select("page_id", "url")).withColumn("found", found)
    if labelled is None:
        labelled = urls.where("found is not null").withColumn(
            "blocked", (F.col("found.verdict") == "block").cast("int"))
    else:
        labelled = parts(labelled.select("url", "blocked"))
    judged = fit(labelled).judge(urls)
    return judged.select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked") == 1, "block").otherwise("allow"))
        .alias("verdict"))
