"""Loading deliveries incrementally, restartable after a stop.

A delivery is the set of rows sharing a ``file_date``. Applied deliveries are noted
in a small ledger folder, with their row count and a digest of their rows, after their data
has committed. A restart so only picks up what is missing, and a day that has gained or
changed rows since is applied again, which is harmless because both loads are idempotent:

* every delivery day has a folder of its own, which applying the delivery replaces with its distinct
  rows: no look-up of the whole table. Rows identical in all columns share a day, so none is stored twice;
* a corrected result arrives on a later day, and readers take the latest row of each resultId.

The race_results mart is brought up to date by season. Each season's rows carry a digest of the
result deliveries they were built from, so notes and rows can't part: a season whose
deliveries have another digest now, or that a stopped run left missing, is built again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.layers import DEFAULT_SOURCE_LABEL, Layers
from pitwall.operators import storage
from pitwall.operators.batches import read_batches, write_batches
from pitwall.operators.tables import read_version
from pitwall.operators.versions import valid_results, with_season
from pitwall.plans.ingest import SPECS
from pitwall.plans.marts import MART_INPUTS, build_race_results
from pitwall.session import cut_lineage, new_folder
from pitwall.sources import Feeds, schemas

C = F.col
RESULT_COLUMNS = [f.split(" ")[0] for f in schemas.RESULTS_DELIVERED.split(", ")]
LEDGER = "file_date date, rows bigint, digest string, applied_at timestamp"
LAP_COLUMNS = [f.split(" ")[0] for f in schemas.LAP_TIMES_DELIVERED.split(", ")]
# Rows times columns that a task stores.
VALUES_PER_TASK = 1_000_000


def _applied(spark: SparkSession, ledger: str) -> DataFrame | None:
    if not storage.exists(spark, ledger):
        return None
    notes = spark.read.schema(LEDGER).parquet(ledger).groupBy("file_date")
    return notes.agg(F.max_by(F.struct("rows", "digest"), "applied_at").alias("noted")).select("file_date", "noted.*")


def pending_deliveries(spark: SparkSession, feed: DataFrame, ledger: str) -> list[tuple]:
    """(delivery day, rows, digest) for days of ``feed`` that the ledger lacks or notes otherwise, oldest first."""
    digest = F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)")).cast("string")
    days = feed.groupBy("file_date").agg(F.count("*").alias("rows"), digest.alias("digest"))
    done = _applied(spark, ledger)
    if done is not None:
        days = days.join(done, ["file_date", "rows", "digest"], "left_anti")
    return sorted((r["file_date"], r["rows"], r["digest"]) for r in days.collect())


def _note(spark: SparkSession, ledger: str, days: list) -> None:
    spark.createDataFrame(days, "file_date date, rows bigint, digest string").withColumn(
        "applied_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(ledger)


def gather_deliveries(feed: DataFrame, days: list[tuple]) -> DataFrame:
    """The distinct rows of ``feed`` on ``days``, moved once: to one task for each day, and to several for a large day.

    Equal rows share a day and a hash, so they meet in one task wherever a day is split.
    """
    most = max(1, VALUES_PER_TASK // len(feed.columns))
    by_parts: dict[int, list[date]] = {}
    for day, rows, _ in days:
        by_parts.setdefault(1 << ((rows - 1) // most).bit_length(), []).append(day)
    parts = F.lit(1)
    for n in by_parts.keys() - {1}:
        parts = F.when(C("file_date").isin(by_parts[n]), n).otherwise(parts)
    tasks = math.ceil(sum(rows for _, rows, _ in days) / most)
    rows = feed.where(C("file_date").isin([d[0] for d in days])).withColumn("_part", F.pmod(F.xxhash64(*feed.columns), parts))
    # Sorted by day first, as they are stored: one sort serves both.
    copies = Window.partitionBy("file_date", "_part", *feed.columns).orderBy("file_date")
    moved = rows.repartition(tasks, "file_date", "_part").withColumn("_copy", F.row_number().over(copies))
    return moved.where("_copy = 1").select(*feed.columns)


def _apply_pending(spark: SparkSession, feed: DataFrame, target: str, ledger: str) -> None:
    """Store every pending delivery of ``feed`` as a folder of ``target``, then note it."""
    days = pending_deliveries(spark, feed, ledger)
    if days:
        rows = gather_deliveries(feed, days)
        write_batches(rows.withColumn("delivery", C("file_date")), target, "delivery", gathered=True)
        _note(spark, ledger, days)


def upsert_results(spark: SparkSession, results: DataFrame, target: str, ledger: str) -> DataFrame:
    """Apply pending results deliveries; return the latest delivered row of every resultId."""
    rows = results.select(*RESULT_COLUMNS)
    _apply_pending(spark, rows, target, ledger)
    return valid_results(read_batches(spark, target, rows.schema))


def append_lap_deliveries(spark: SparkSession, laps: DataFrame, target: str, ledger: str) -> DataFrame:
    """Apply pending lap-time deliveries; return the target (the distinct lap rows)."""
    rows = laps.select(*LAP_COLUMNS)
    _apply_pending(spark, rows, target, ledger)
    return read_batches(spark, target, rows.schema)


def refresh_touched_seasons(spark: SparkSession, feeds: Mapping[str, DataFrame], path: str, label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Replace the seasons of the race_results mart at ``path`` that result deliveries have touched since its last refresh.

    ``feeds`` holds the raw results, races, circuits, drivers and constructors. Stored rows of all other seasons stay as
    they are; a missing mart is built whole. Changes in feeds other than results touch no season. Returns the seasons replaced.
    """
    results = feeds["results"]
    rows = F.sum(F.xxhash64(*results.columns).cast("decimal(38,0)")).cast("string")  # the same in any order of rows
    dealt = with_season(results, feeds["races"]).groupBy("season").agg(F.concat_ws(":", F.count("*"), rows).alias("deliveries"))
    noted = _stored_seasons(spark, path).groupBy("race_year").agg(F.max("deliveries").alias("noted"))
    known = C("season").eqNullSafe(C("race_year")) & (C("deliveries") == C("noted"))
    touched = cut_lineage(dealt.join(noted, known, "left_anti"))
    if not touched.isEmpty():
        own = {"races": feeds["races"].join(touched, C("year").eqNullSafe(C("season")), "left_semi")}
        inputs = [SPECS[t].transform(own.get(t, feeds[t]), label) for t in MART_INPUTS["race_results"]]
        built = build_race_results(*inputs).join(touched, C("race_year").eqNullSafe(C("season"))).drop("season")
        (
            built.hint("rebalance", "race_year")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("race_year")
            .parquet(path)
        )
    # Seasons whose results all name unknown races, drivers or teams have no rows to replace.
    return touched.select("season").join(_stored_seasons(spark, path), C("season").eqNullSafe(C("race_year")), "left_semi")


def _stored_seasons(spark: SparkSession, path: str) -> DataFrame:
    empty = [SPECS[t].transform(spark.createDataFrame([], SPECS[t].schema), "") for t in MART_INPUTS["race_results"]]
    schema = build_race_results(*empty).schema.add("deliveries", "string")
    return read_version(spark, path, schema) if storage.exists(spark, path) else spark.createDataFrame([], schema)


# Jobs over a landing folder ------------------------------------------------------------


def incremental_results_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers.for_input(spark, source_dir)
    return upsert_results(
        spark,
        Feeds(spark, source_dir).results,
        layers.processed_path("results_delivered"),
        layers.side_root("_deliveries/results_delivered"),
    )


def incremental_lap_times_append(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers.for_input(spark, source_dir)
    return append_lap_deliveries(
        spark,
        Feeds(spark, source_dir).lap_times,
        layers.processed_path("lap_times_delivered"),
        layers.side_root("_deliveries/lap_times_delivered"),
    )


def incremental_mart_refresh(spark: SparkSession, source_dir: str, built_until: date = date(2020, 12, 31)) -> DataFrame:
    """A race_results mart built from the deliveries up to a day, then brought up to date with all later ones.

    One row per season of the finished mart, with ``rewritten`` for those that later deliveries touched.
    """
    feeds, path = Feeds(spark, source_dir), new_folder(spark)
    now = {t: getattr(feeds, t) for t in MART_INPUTS["race_results"]}
    refresh_touched_seasons(spark, now | {"results": now["results"].where(C("file_date") <= F.lit(built_until))}, path)
    touched = refresh_touched_seasons(spark, now, path).withColumn("rewritten", F.lit(True))
    seasons = _stored_seasons(spark, path).groupBy("race_year").agg(F.count("*").alias("mart_rows"), F.sum(C("points").cast("double")).alias("points"))
    found = seasons.join(touched, C("race_year").eqNullSafe(C("season")), "left")
    return found.select("race_year", "mart_rows", "points", F.coalesce("rewritten", F.lit(False)).alias("rewritten"))
