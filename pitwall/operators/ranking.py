"""Competition ranking ("1 + the number of rows strictly ahead") inside groups.

A plain ``rank()`` window puts a whole group (say, a season of a growing field) in one
task. Here the window only runs over the distinct score tuples of each group, whose
number is bounded by the range of scores rather than by the number of competitors;
the ranks are then joined back to the rows on the score tuple.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    score_cols: Sequence[str],
    name: str = "standing",
) -> DataFrame:
    """Add ``name`` = 1 + number of rows in the same group with a better score tuple.

    Scores compare descending, column by column; NULL ranks below any number. Rows with
    equal scores share a rank.
    """
    keyed = df.groupBy(*group_cols, *score_cols).agg(F.count("*").alias("_tied"))
    order = [F.col(c).desc_nulls_last() for c in score_cols]
    w = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = keyed.select(
        *[F.col(c).alias(f"_k_{c}") for c in (*group_cols, *score_cols)],
        (F.coalesce(F.sum("_tied").over(w), F.lit(0)) + 1).cast("int").alias(name),
    )
    cond: Column | None = None
    for c in (*group_cols, *score_cols):
        term = df[c].eqNullSafe(ranks[f"_k_{c}"])
        cond = term if cond is None else cond & term
    joined = df.join(ranks, cond, "inner")
    return joined.drop(*[f"_k_{c}" for c in (*group_cols, *score_cols)])


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str], k: int) -> DataFrame:
    """Rows whose competition rank within their group is at most ``k`` (ties at the cut kept)."""
    return competition_rank(df, group_cols, score_cols, "standing").where(F.col("standing") <= k)
