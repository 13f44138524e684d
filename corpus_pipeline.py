"""Raw documents to token-id files for training a language model.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with their
columns; the last returns a digest of the files it writes. ``folder`` holds the tables
documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import decontaminate, near_dedup, quality_model, queries, source_mix
from pitwall.session import cut_lineage


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier, learnt from labels, takes for junk."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_model.good_texts(docs, quality_model.train(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark questions."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = cut_lineage(decontaminate.contaminated(docs, benchmark).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources reach their target weights; some are left out, some repeat."""
    return source_mix.mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token-id files and read their digest back."""
    return queries.digests_of(docs)


STAGES = [
    ("good_quality", good_quality),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark", without_benchmark),
    ("mixed_sources", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written and reread as the next one's input."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
