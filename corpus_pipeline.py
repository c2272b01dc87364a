"""From raw documents to token ids: filter, remove copies and leaks, mix sources, encode.

``run(spark, folder)`` applies the stages to the table ``documents`` of a folder. Each stage is
a function of the session, the documents that the stage before it kept, and the folder; its
result is written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcast.llm.decontaminate import without_leaks
from sparkcast.llm.mixing import cycled_weights, draw_documents, plan_mix
from sparkcast.llm.rules import judge, trusted_labels
from sparkcast.llm.simhash import keep_one_per_group
from sparkcast.llm.tokens import tokenize_documents
from sparkcast.llm.words import table, word_count
from sparkcast.session import settle


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge(docs, trusted_labels(table(spark, folder, "labels")))
    return judged.where("kept").select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs, shingle_words=4, distance=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, sources weighing 1, 2, 3 in turn."""
    sized = docs.withColumn("size", word_count(F.col("text")))
    return draw_documents(plan_mix(sized, cycled_weights(docs))).select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids in the written files."""
    return tokenize_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
