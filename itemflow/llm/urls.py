"""URL filter: a rule list first, then logistic regression on hashed character n-grams.

The regression learns from a small table of labelled URLs and judges the URLs
that no rule covers. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.storage import own_columns

ALLOW, BLOCK = "allow", "block"
# (host, path, verdict): a rule covers its host with all subdomains, below its path.
RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

GRAM_SIZES = (3, 4)
FEATURES = 1 << 14
# Labelled URLs that the regression is fitted on, at most.
MAX_LABELLED = 10_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null URL or one without ``://``."""
    return pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})


def match_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers a URL, as ``struct<rule, verdict>``; null when none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        named = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(covers, named).otherwise(found)
    return found


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with the part it comes from."""

    def grams(text: Column, mark: str, n: int) -> Column:
        last = F.greatest(F.length(text) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    parts = ((F.concat(F.lit("^"), host, F.lit("$")), "h"), (F.concat(path, F.lit("$")), "p"))
    return F.concat(*[grams(text, mark, n) for text, mark in parts for n in GRAM_SIZES])


def _featured(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    return hashing.transform(urls.withColumn("_grams", url_grams(F.col("host"), F.col("path")))).drop("_grams")


def fit_urls(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LogisticRegressionModel | None:
    """Fit on at most ``max_labelled`` rows of ``url, verdict`` (allow or block), drawn by a hash of the URL.

    Returns None when the rows don't hold both verdicts.
    """
    known = labelled.where(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)).select("url", "verdict")
    drawn = split_url(known.distinct().orderBy(F.xxhash64("url"), "url", "verdict").limit(max_labelled))
    rows = _featured(drawn.withColumn("_label", (F.col("verdict") == BLOCK).cast("double"))).cache()
    try:
        if rows.select("_label").distinct().count() < 2:
            return None
        return LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=30).fit(rows)
    finally:
        rows.unpersist()


@own_columns("page_id", "url")
def judge_urls(pages: DataFrame, model: LogisticRegressionModel | None, rules=RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row by its ``url``.

    The verdict is that of the longest rule that covers the URL; the regression
    judges the rest, and without a model they are allowed. Columns of these
    names that the input already has are replaced.
    """
    split = split_url(pages.drop("host", "path", "rule", "verdict"))
    split = split.withColumn("_rule", match_rule(F.col("host"), F.col("path"), rules))
    guess = F.lit(ALLOW)
    if model is not None:
        scored = model.copy({model.predictionCol: "_guess", model.rawPredictionCol: "", model.probabilityCol: ""})
        split = scored.transform(_featured(split)).drop("_features")
        guess = F.when(F.col("_guess") == 1, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return split.select(
        *[c for c in split.columns if c not in ("_rule", "_guess")],
        F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), guess).alias("verdict"),
    )
