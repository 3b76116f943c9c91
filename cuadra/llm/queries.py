"""Entry points: each applies one operator to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.byte_pairs import round_trip_digests
from cuadra.llm.language_codes import fit_language_model, predict_languages
from cuadra.llm.length_buckets import pack_by_length
from cuadra.llm.near_duplicates import near_duplicate_classes
from cuadra.llm.pairwise_quality import fit_quality_model, score_quality
from cuadra.llm.repeated_passages import remove_repeated_passages
from cuadra.llm.repetition import repetition_report
from cuadra.llm.sampling import fold
from cuadra.llm.token_alignment import align_tokens, weigh_links
from cuadra.llm.url_verdicts import fit_url_model, host_of, judge_urls, longest_rule, path_of
from cuadra.llm.weak_toxicity import fit_toxicity_model, score_toxicity

#: Sites and folders whose pages are wanted or not; all others are judged by what these teach.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def language_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of fitting."""
    docs = _table(spark, folder, "documents")
    model = fit_language_model(docs.where(fold("doc_id", 5) != 0))
    return predict_languages(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the verdict of the quality rules for every document."""
    return repetition_report(_table(spark, folder, "documents"))


def weak_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of fitting."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_toxicity_model(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def pairwise_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out of fitting."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_quality_model(docs, labels.where(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    return round_trip_digests(_table(spark, folder, "documents"), rank_file())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its first document's doc_id and text hash."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the ranges cut out."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select("doc_id", "text", "removed")


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sequences with the batch that each belongs to."""
    return pack_by_length(_table(spark, folder, "documents"), rank_file())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary align in every document.

    groups_sha256 is the digest of the ids between common token ends, '' for a text without tokens.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    weighed = weigh_links(aligned.select("doc_id", "n_a", "n_b", digest, "pairs", "times"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by trees that learned from the URLs with a rule."""
    pages = _table(spark, folder, "pages")
    ruled = pages.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn("rule", longest_rule(URL_RULES))
    labelled = ruled.where("rule IS NOT NULL").select("url", F.col("rule").isin([r for r, v in URL_RULES.items() if v == "block"]).alias("blocked"))
    return judge_urls(pages, URL_RULES, fit_url_model(labelled))
