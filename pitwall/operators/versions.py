"""Resolving re-delivered rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the largest ``version_col``.

    Rows sharing a key and a version are copies, so any of them will do. The filter on
    ``row_number() = 1`` lets Spark insert a partial per-key limit before the shuffle,
    so each map task ships at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def valid_results(results: DataFrame) -> DataFrame:
    """Results with only the latest delivered version of each resultId (exact repeats collapse)."""
    return latest_versions(results, ["resultId"], "file_date")


def with_season(df: DataFrame, races: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose raceId matches a race and add that race's year as ``season``.

    Races are the small side of the join, but their number grows with the data, so
    the join strategy is left to Spark's size estimate and adaptive execution.
    """
    cols = [F.col("raceId").alias("_race_key"), F.col("year").alias("season")] + [F.col(c) for c in extra]
    r = races.select(*cols)
    return df.join(r, df["raceId"] == r["_race_key"], "inner").drop("_race_key")


def bag_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one of two tables of the same columns holds more often, with ``change`` and ``copies``.

    Taking the ``removed`` copies from ``old`` and adding the ``added`` ones gives ``new``. NULL equals NULL.
    """
    both = old.withColumn("_held", F.lit(-1)).unionByName(new.withColumn("_held", F.lit(1)))
    more = both.groupBy(*old.columns).agg(F.sum("_held").alias("_more")).where("_more != 0")
    change = F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change")
    return more.select(change, F.abs("_more").alias("copies"), *old.columns)
