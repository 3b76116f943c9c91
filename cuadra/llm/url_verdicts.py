"""Allows or blocks URLs: by rules where one fits, else by boosted trees on how a URL is written.

The trees learn from labelled URLs. They see lengths, depth, the share of digits, entropy, the number
of parameters, and how often labelled URLs of the same host suffix or first folder were blocked.
All of it is column expressions and Spark's own boosted trees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.sampling import bounded_sample
from cuadra.llm.scratch import stored

#: A suffix's share counts as if so many more URLs had the share of all.
PRIOR = 20
#: Parts of a URL whose labelled URLs are counted.
SUFFIXES = {
    "top": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "folder": "regexp_extract(path, '^/([^/]*)/', 1)",
}


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next slash, question mark or hash, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty for NULL or without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest of the rules that fit the columns host and path, or NULL.

    A rule such as `example.com/en/` fits its host and all subdomains, where the path begins with the
    rule's. Every rule becomes a part of the expression, so the list should be written by hand.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        found = F.when(fits & F.startswith(F.col("path"), F.lit(slash + path)), rule).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character, from how often each character occurs."""
    size = F.char_length(text)
    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")

    def add(total: Column, letter: Column) -> Column:
        share = (size - F.char_length(F.replace(text, letter, F.lit("")))) / size
        return total - share * F.log2(share)

    return F.aggregate(letters, F.lit(0.0), add)


def measures() -> dict[str, Column]:
    """The lexical features of the columns url, host and path."""
    url = F.coalesce(F.col("url"), F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "url_length": F.char_length(url),
        "host_length": F.char_length("host"),
        "path_length": F.char_length("path"),
        "host_labels": F.regexp_count("host", F.lit(r"\.")),
        "host_dashes": F.regexp_count("host", F.lit("-")),
        "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.char_length(url), F.lit(1)),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "host_entropy": entropy(F.col("host")),
        "entropy": entropy(url),
    }


@dataclass
class UrlModel:
    """Fitted trees, and for each suffix the share of its labelled URLs that were blocked."""

    trees: PipelineModel
    shares: DataFrame
    share: float


def _with_features(urls: DataFrame, shares: DataFrame, share: float) -> DataFrame:
    for name, key in SUFFIXES.items():
        found = shares.where(F.col("kind") == name).select(F.col("key").alias(f"{name}_key"), F.col("share").alias(f"{name}_share"))
        urls = urls.withColumn(f"{name}_key", F.expr(key)).join(found, f"{name}_key", "left").drop(f"{name}_key")
    return urls.select("*", *(c.cast("double").alias(n) for n, c in measures().items())).fillna(share, [f"{n}_share" for n in SUFFIXES])


def fit_url_model(labelled: DataFrame, sample: int = 20_000, rounds: int = 20, depth: int = 4) -> UrlModel | None:
    """Fit on labelled(url, blocked); suffixes are counted in all rows, the trees grow on about `sample` URLs.

    Rows without a URL or label are left out. None if the labels aren't of both kinds.
    """
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", F.col("blocked").cast("int").alias("label"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    total = known.agg(F.count("label").alias("n"), F.sum("label").alias("blocked")).first()
    if not total["n"] or total["blocked"] in (0, total["n"]):
        return None
    share = total["blocked"] / total["n"]
    kinds = F.inline(F.array(*(F.struct(F.lit(n).alias("kind"), F.expr(key).alias("key")) for n, key in SUFFIXES.items())))
    counted = known.select("label", kinds).groupBy("kind", "key").agg(((F.sum("label") + PRIOR * share) / (F.count("label") + PRIOR)).alias("share"))
    shares = stored(counted, "url-suffixes")
    rows = stored(_with_features(bounded_sample(known, "url", sample), shares, share), "url-sample")
    if rows.select("label").distinct().count() < 2:
        return None
    inputs = VectorAssembler(inputCols=[*measures(), *(f"{n}_share" for n in SUFFIXES)], outputCol="features")
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=11).fit(inputs.transform(rows))
    return UrlModel(PipelineModel([inputs, trees]), shares, share)


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel | None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) for each row of pages.

    rules maps each rule to `allow` or `block`. score is the trees' probability of a block, which
    decides from one half on where no rule fits. A NULL URL is judged as an empty one. Without a model
    the score is NULL and what no rule blocks is allowed.
    """
    urls = pages.select(F.col(id_col), F.col(url_col).alias("url")).select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    score = F.lit(None).cast("double")
    if model:
        urls = model.trees.transform(_with_features(urls, model.shares, model.share))
        score = F.element_at(vector_to_array("probability"), 2)
    urls = urls.select(id_col, "host", "path", longest_rule(rules).alias("rule"), score.alias("score"))
    ruled = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None)
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return urls.select(id_col, "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"), "score")
