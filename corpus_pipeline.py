"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its
result is written as Parquet and read again as the next stage's ``docs``, so
a stage that fails is all that has to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortlake.llm import contamination, jaccard_join, language_id, mixing, token_store
from sortlake.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return language_id.keep_identified(docs, language_id.train(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_similar(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that each source has its target share of words."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids; returns each document's place, length and checksum."""
    return token_store.encode_documents(docs, token_store.word_tokenizer_file())


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", remove_near_copies),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
