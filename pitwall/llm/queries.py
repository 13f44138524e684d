"""The operators applied to a folder of tables: documents, labels and benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    decontaminate, hard_negatives, language_model, line_dedup, merkle, near_dedup, private_data, quality_model, quality_rules, shards,
    source_mix, token_files,
)
from pitwall.llm.id_sets import marked
from pitwall.session import new_folder

C = F.col


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return line_dedup.without_repeats(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the question and how much of it they hold."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules.

    ``base_failed`` marks texts under 50 words or with more than half of their words in
    repeated windows; these are never kept.
    """
    measured = quality_rules.measured(_table(spark, folder, "documents"))
    failed = (C("n_words") < 50) | (100 * C("n_repeat_words") > 50 * C("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & C("kept"))


def source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mix.mixed(_table(spark, folder, "documents")).drop("text_key")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, as ``kind:start:end`` spans, and how often."""
    found = private_data.private_spans(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("bigint")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(private_data.KINDS)]
    both = F.array_distinct(F.sort_array(F.concat("base", "found")))
    return found.select("doc_id", *counts, F.sha2(_spans(C("base")), 256).alias("base_sha256"), _spans(both).alias("spans"))


def _spans(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, private_data.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, and each document's place in its shard."""
    return shards.balanced_shards(_table(spark, folder, "documents"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled good rather than like the whole corpus."""
    good = _table(spark, folder, "labels").where("quality = 1")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counts = language_model.gather(marked(docs, good, "doc_id", "good"), C("good"))
    return language_model.scored(docs, counts)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, learnt from labels."""
    docs = _table(spark, folder, "documents")
    return quality_model.scored(docs, quality_model.train(docs, _table(spark, folder, "labels")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, and describe each document as read back from them."""
    return digests_of(_table(spark, folder, "documents"))


def digests_of(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of ``docs`` from token-id files in a new intermediate folder."""
    spark = docs.sparkSession
    path = new_folder(spark)
    token_files.write_tokens(docs, path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def manifest_checks(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against a copy whose texts lost their line breaks in half of the rows.

    ``verified`` is false for exactly the rows of the copy that differ.
    """
    docs = _table(spark, folder, "documents")
    digest = lambda text: merkle.row_digest([C("doc_id"), C("source"), C("lang"), C("n_chars"), text])
    altered = F.crc32(C("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(altered & C("text").contains("\n"), digest(F.translate("text", "\n", "")))
    leaves = docs.select("source", "doc_id", digest(C("text")).alias("leaf"), copied.alias("copied"))
    leaves = leaves.withColumn("copied", F.coalesce("copied", "leaf"))
    hexed = lambda c: F.lower(F.hex(c)).alias(c)
    checked = merkle.verified(merkle.manifest(leaves), "copied")
    return checked.select(
        "doc_id", "leaf", hexed("subroot"), hexed("root"), F.lower(F.hex("proof")).alias("proof_sha256"), hexed("folded_root"),
        (C("folded_root") == C("root")).alias("verified"),
    )


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector and each of its five best partners, five hard negatives.

    Every seventh row has its label moved on by one, which stands in for mislabelled rows.
    """
    moved = F.when(C("vec_id") % 7 == 0, (C("label") + 1) % 10).otherwise(C("label"))
    vectors = _table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mined(vectors, C("vec_id") % 100 == 0)
