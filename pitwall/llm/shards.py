"""Contiguous shards of nearly equal size, cut from running totals of bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.ordering import running_totals

C = F.col


def balanced_shards(docs: DataFrame, n_shards: int = 16, whole_group: float = 0.05) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text).

    Rows are ordered by content, so that equal texts lie side by side, and the running
    total of sizes (UTF-8 bytes plus 1; a null text counts 1) is cut at equal targets. A group of
    equal texts that a cut would split stays whole if it is no larger than ``whole_group``
    of a shard; larger groups are split, which keeps shards equal. ``slot`` numbers the
    rows of a shard from 0. ``text_crc32`` is null for a null text.
    """
    rows = docs.select(
        C("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(C("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
        F.lit(1).cast("bigint").alias("rows"),
    )
    placed = running_totals(rows, [C("text_key"), C("doc_id")], ["size", "rows"])
    total = placed.agg(F.max(C("size_before") + C("size"))).first()[0] or 1
    placed = placed.withColumn("shard", F.expr(f"size_before * {n_shards} div {total}").cast("int"))
    split = (
        placed.groupBy("text_key")
        .agg(F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard"), F.sum("size").alias("group_size"))
        .where((C("first_shard") < C("last_shard")) & (C("group_size") <= whole_group * total / n_shards))
    )
    # A cut splits one group at most, so there are fewer of them than shards.
    kept_whole = placed.join(F.broadcast(split.select("text_key", "first_shard")), "text_key", "left")
    sharded = kept_whole.withColumn("shard", F.coalesce("first_shard", "shard"))
    starts = sharded.groupBy("shard").agg(F.min("rows_before").alias("start"))
    return sharded.join(F.broadcast(starts), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (C("rows_before") - C("start")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
