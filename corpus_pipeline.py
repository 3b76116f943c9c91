"""The corpus pipeline: from raw documents to packed training batches, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.length_buckets import pack_by_length
from cuadra.llm.near_duplicates import first_of_each_class
from cuadra.llm.pairwise_quality import features, fit_quality_model
from cuadra.llm.queries import rank_file
from cuadra.llm.repeated_passages import remove_repeated_passages
from cuadra.llm.repetition import measure, verdicts
from cuadra.llm.scratch import stored
from cuadra.llm.spans import keep_texts


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score above the threshold of a model fitted on the labelled ones; all, where none is labelled."""
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return keep_texts(docs, lambda block: model.score(features(block)) >= 0.5) if model else docs


def keep_varied(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat themselves too much and have ten words or more, so no NULL or empty text."""
    return keep_texts(docs, lambda block: verdicts(measure(block))[1])


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates, by id. Repeated rows go; texts that share an id are separate documents."""
    return first_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; one that is nothing else goes. NULL and empty texts stay."""
    ranges = "_".join(["removed", *docs.columns])  # longer than any column's name, so a new one
    cut = remove_repeated_passages(docs, ranges_col=ranges).where((F.size(ranges) == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' sequences of tokens in batches of like length."""
    return pack_by_length(docs, rank_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_varied),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's table is stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
