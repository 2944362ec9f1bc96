"""URL filter: explicit rules first, then a classifier on the letters of host and path.

The classifier is a logistic regression on hashed character n-grams, so it recognises parts
of names (``casino``, ``pills``) in hosts it has never seen. It is trained from a small table
of labelled URLs; ``labelled_urls`` gives one to start from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names made up for the starting table: sites a text corpus leaves out, and ordinary ones.
BLOCKED_NAMES = [
    "adult", "adult-video", "banner-ads", "ads-server", "best-casino", "casino-bonus", "cheap-loans", "cheap-meds",
    "click-track", "tracker", "escort", "free-porn", "free-slots", "sports-bets", "betting", "hot-xxx", "lottery-win",
    "malware", "online-pills", "diet-pills", "payday-loan", "phishing", "poker", "popup-ads", "spam", "spam-links",
    "link-farm", "viagra", "warez", "win-prize",
]
ALLOWED_NAMES = [
    "archive", "astronomy", "bakery", "blog-garden", "books", "chemistry", "city-council", "cooking", "docs", "forest",
    "forum", "geography", "gallery", "health-service", "history", "library", "local-news", "math", "museum", "music",
    "newspaper", "physics", "recipes", "research", "school", "science", "teacher", "theatre", "travel", "university",
    "weather", "wiki", "winter-sports", "workshop", "the-nation", "another-story", "other-things", "stationery",
]
_PREFIXES = ["", "www.", "m.", "blog."]
_ENDINGS = [".example.com/en/{n}", ".example.org/fr/{n}.html", ".example.net/de/{n}/", ".example.com/es/{n}?page=2"]
# The same names as sites of their own, under subdomains that say nothing about them.
_OWN_SITES = ["https://{name}.com/en/{n}", "https://www.{name}.org/fr/{n}.html", "https://shop.{name}.net/de/{n}/", "https://en.{name}.com/es/{n}?page=2"]
# And as pages of sites whose names say nothing about them.
_IN_PATHS = ["https://example.org/{name}/{n}", "https://www.example.com/en/{name}.html", "https://pages.example.net/de/{n}/{name}/"]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, label) with label 1 for blocked: each name as a subdomain, as a site of its own and in paths."""
    forms = [f"https://{prefix}{{name}}{ending}" for prefix, ending in zip(_PREFIXES, _ENDINGS, strict=True)] + _OWN_SITES + _IN_PATHS
    rows = [(form.format(name=name, n=17 * i + 101), label)
            for label, names in ((1.0, BLOCKED_NAMES), (0.0, ALLOWED_NAMES)) for i, name in enumerate(names) for form in forms]
    return spark.createDataFrame(rows, "url string, label double")


def host_and_path(url: str = "url") -> dict[str, Column]:
    """Host after the first ``://`` with A-Z lower-cased, and the path after it; both end at
    ``?`` or ``#``. Both are empty for NULL and for a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(F.col(url), parts, 1), F.lit(""))
    return {"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            "path": F.coalesce(F.regexp_extract(F.col(url), parts, 2), F.lit(""))}


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``, or NULLs.

    A rule is (verdict, host and path prefix), like ``("block", "example.com/de/")``. It fits
    its host and all subdomains. Meant for lists of up to some hundred rules.
    """
    rule: Column = F.lit(None).cast("string")
    verdict: Column = F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # the longest is tried first
        name, slash, rest = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(what)).otherwise(verdict)
    return rule, verdict


def _ngrams(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """``grams``: the n-grams of host (without a leading ``www.``) and path, told apart."""
    name = F.regexp_replace("host", r"^www\.", "")

    def grams(text: Column, mark: str, n: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), padded.substr(i, F.lit(n))))

    path = F.regexp_replace("path", "[0-9]+", "0")
    return df.withColumn("grams", F.concat(*[grams(name, "h:", n) for n in sizes], *[grams(path, "p:", n) for n in sizes]))


def train(labelled: DataFrame, url: str = "url", label: str = "label", sizes: Sequence[int] = (3, 4, 5),
          dimensions: int = 1 << 16, regularisation: float = 0.01) -> PipelineModel:
    rows = labelled.select(F.col(url).alias("url"), F.col(label).cast("double").alias("label")).where("label is not null")
    given = _ngrams(rows.withColumns(host_and_path("url")), sizes)
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=dimensions, binary=True),
        LogisticRegression(regParam=regularisation, maxIter=60),
    ]).fit(given)


def judge(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = (), key: str = "page_id",
          url: str = "url", sizes: Sequence[int] = (3, 4, 5), threshold: float = 0.5) -> DataFrame:
    """Per row: ``key``, host, path, rule, verdict (``block`` or ``allow``) and score, the
    classifier's probability of block. A rule's verdict stands above the score."""
    rule, verdict = matching_rule(rules)
    given = _ngrams(pages.select(F.col(key), F.col(url).alias("__url")).withColumns(host_and_path("__url")), sizes)
    scored = model.transform(given).withColumn("score", vector_to_array("probability")[1])
    learned = F.when(F.col("score") >= threshold, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(key, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "score")
