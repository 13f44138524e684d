"""Sets of ids as bits, small enough to go to where the texts are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import cut_lineage

C = F.col

#: Blocks of 64 ids that every executor may hold, some 60 MB.
MOST_BLOCKS = 1 << 20


def marked(df: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: whether its bigint ``key`` is among those of ``ids``; false for null.

    Each block of 64 neighbouring ids is one row of bits, so millions of ids can be broadcast and the rows of
    ``df`` stay in place. Ids that fill more than ``MOST_BLOCKS`` blocks leave the kind of join to Spark.
    """
    block = lambda: F.shiftright(key, 6)
    place = C(key).bitwiseAND(63).cast("int")
    bit: Column = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    blocks = cut_lineage(ids.where(C(key).isNotNull()).groupBy(block().alias("_block")).agg(F.bit_or(bit).alias("_bits")))
    if blocks.count() <= MOST_BLOCKS:
        blocks = F.broadcast(blocks)
    found = df.withColumn("_block", block()).join(blocks, "_block", "left")
    return found.withColumn(name, F.coalesce(F.bit_get("_bits", place) == 1, F.lit(False))).drop("_block", "_bits")
