"""Prepare a training corpus from raw documents: filter, clean, deduplicate, decontaminate and mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import decontaminate, line_templates, mixing, quality_votes, simhash
from gridcast.llm.texts import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that their most similar labelled texts vote to be of good quality."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_votes.keep_quality(docs, quality_votes.fit_votes(docs, labels))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the lines whose templates recur across documents; `n_chars` follows the new text."""
    return line_templates.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=4, bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents by source weights, each as often as the mix takes it."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate_lines),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's documents, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
