"""Structured Streaming jobs over feed files as they land.

Every job keeps its progress (and any aggregation state) in a checkpoint folder, so a
stopped stream resumes where it left off. Sinks are either Spark's file sink, which
commits each micro-batch exactly once, or ``foreachBatch`` writers whose effect is
idempotent per batch (replacing the folder of that batch id), so a batch replayed after a
failure leaves the same result. Readers take the latest row of each key.

The ``*(spark, source_dir)`` entry points run each stream until all files present
have been processed (``availableNow``) and return the sink read back as a table.
"""

from __future__ import annotations

import os
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.layers import Layers
from pitwall.operators import storage
from pitwall.operators.batches import read_batches, write_batches
from pitwall.operators.versions import latest_versions, valid_results, with_season
from pitwall.plans.ingest import LAP_TIMES as LAP_SPEC
from pitwall.plans.standings import championship_table
from pitwall.session import cut_lineage, discard
from pitwall.sources import Feeds, feed_path, schemas

C = F.col


def stream_feed(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving at ``path`` (a folder, or one file) under ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.exists(spark, path) and not storage.is_dir(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_until_caught_up(writer) -> None:
    """Start a stream that processes everything available now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class StreamPaths:
    """Checkpoint and output folders of one named stream."""

    def __init__(self, layers: Layers, name: str):
        base = layers.side_root(f"streams/{name}")
        self.checkpoint = f"{base}/checkpoint"
        self.output = f"{base}/output"
        self.extra = f"{base}/extra"


# Stateless streams --------------------------------------------------------------------------


def ingest_lap_stream(laps: DataFrame, label: str) -> DataFrame:
    return LAP_SPEC.transform(laps, label)


def late_result_alerts(results: DataFrame, races: DataFrame, max_days: int = 7) -> DataFrame:
    r = races.where(C("date").isNotNull()).select(C("raceId").alias("_race"), "date")
    j = results.join(r, results["raceId"] == r["_race"])
    delay = F.datediff("file_date", "date")
    return j.where(delay > max_days).select(
        C("resultId").alias("result_id"), C("raceId").alias("race_id"), "file_date", delay.alias("delay_days")
    )


def lap_quarantine_split(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Every lap row with ``reason``: 'unknown_race', 'no_time', or NULL when accepted."""
    known = races.select(C("raceId").alias("_race")).distinct()
    j = laps.join(known, laps["raceId"] == known["_race"], "left")
    reason = F.when(C("_race").isNull(), "unknown_race").when(C("milliseconds").isNull(), "no_time")
    return j.select(*[C(c) for c in laps.columns], reason.alias("reason"))


# Stateful streams ---------------------------------------------------------------------------


def live_positions(laps: DataFrame) -> DataFrame:
    """Per car and race: latest lap seen, its running position (smallest if shared), rows seen."""
    agg = laps.groupBy("raceId", "driverId").agg(
        F.max(F.struct(C("lap"), (-C("position")).alias("neg_position"))).alias("last"),
        F.count("*").alias("laps_seen"),
    )
    return agg.select(
        C("raceId").alias("race_id"),
        C("driverId").alias("driver_id"),
        C("last.lap").alias("last_lap"),
        (-C("last.neg_position")).alias("position"),
        "laps_seen",
    )


FASTEST_OUTPUT = "race_id long, best_ms int, holders long, timed_rows long"
FASTEST_STATE = "best_ms int, holders string, timed_rows long"


def fastest_lap_so_far(laps: DataFrame) -> DataFrame:
    """Fastest lap of every race so far; ties are tracked as a set of (driver, lap) pairs in state.

    The state function is defined in here so it is shipped to the workers by value.
    """

    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Fold one race's new timed laps into (best time, set of (driver, lap) at it, rows seen)."""
        if state.exists:
            best, holders_text, rows = state.get
            holders = set(holders_text.split(",")) if holders_text else set()
        else:
            best, holders, rows = None, set(), 0
        for pdf in batches:
            rows += len(pdf)
            if pdf.empty:
                continue
            low = int(pdf["milliseconds"].min())
            at_low = pdf[pdf["milliseconds"] == low]
            pairs = {f"{d}:{lap}" for d, lap in zip(at_low["driverId"], at_low["lap"])}
            if best is None or low < best:
                best, holders = low, pairs
            elif low == best:
                holders |= pairs
        state.update((best, ",".join(sorted(holders)), rows))
        yield pd.DataFrame({"race_id": [key[0]], "best_ms": [best], "holders": [len(holders)], "timed_rows": [rows]})

    timed = laps.where(C("milliseconds").isNotNull()).select("raceId", "driverId", "lap", "milliseconds")
    return timed.groupBy("raceId").applyInPandasWithState(
        fold, FASTEST_OUTPUT, FASTEST_STATE, "update", GroupStateTimeout.NoTimeout
    )


def delivery_windows(laps: DataFrame, races: DataFrame, window: str = "1 day", watermark: str = "14 days") -> DataFrame:
    """Lap rows per race and delivery window; deliveries later than the watermark are dropped."""
    r = races.select(C("raceId").alias("_race"), C("year").alias("season"))
    timed = laps.withColumn("delivered_at", C("file_date").cast("timestamp")).withWatermark("delivered_at", watermark)
    j = timed.join(r, timed["raceId"] == r["_race"], "left")
    agg = j.groupBy(F.window("delivered_at", window).alias("w"), "raceId", "season").agg(F.count("*").alias("lap_rows"))
    return agg.select(
        C("raceId").alias("race_id"),
        "season",
        C("w.start").alias("window_start"),
        C("w.end").alias("window_end"),
        "lap_rows",
    )


def _batch_folders(target: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch into its own batch_id folder, replacing it on a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batches(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), target, "batch_id")

    return write


def latest_updates(updates: DataFrame, paths: StreamPaths, keys: list[str]) -> DataFrame:
    """Run a stream of updated aggregates until it has caught up; the latest row of each key."""
    writer = updates.writeStream.outputMode("update").foreachBatch(_batch_folders(paths.output))
    run_until_caught_up(writer.option("checkpointLocation", paths.checkpoint))
    stored = read_batches(updates.sparkSession, paths.output, updates.schema, ("batch_id", "long"))
    return latest_versions(stored, keys, "batch_id").drop("batch_id")


def _appended(rows: DataFrame, paths: StreamPaths) -> DataFrame:
    """Run a stream of final rows into files until it has caught up; all rows written so far."""
    run_until_caught_up(
        rows.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).option("path", paths.output)
    )
    return read_batches(rows.sparkSession, paths.output, rows.schema)


# Jobs over a landing folder ------------------------------------------------------------


def stream_ingest_lap_times(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers.for_input(spark, source_dir)
    laps = stream_feed(spark, feed_path(source_dir, "lap_times"), schemas.LAP_TIMES)
    return _appended(ingest_lap_stream(laps, layers.source_label), StreamPaths(layers, "ingest_lap_times"))


def stream_results_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    results = stream_feed(spark, feed_path(source_dir, "results"), schemas.RESULTS_DELIVERED)
    return valid_results(_appended(results, StreamPaths(Layers.for_input(spark, source_dir), "results_deliveries")))


def stream_live_race_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(Layers.for_input(spark, source_dir), "live_race_positions")
    laps = stream_feed(spark, feed_path(source_dir, "lap_times"), schemas.LAP_TIMES_DELIVERED)
    return latest_updates(live_positions(laps), paths, ["race_id", "driver_id"])


def stream_race_fastest_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(Layers.for_input(spark, source_dir), "race_fastest_lap")
    laps = stream_feed(spark, feed_path(source_dir, "lap_times"), schemas.LAP_TIMES_DELIVERED)
    return latest_updates(fastest_lap_so_far(laps), paths, ["race_id"])


def standings_batches(races: DataFrame, store: str, standings: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: store its results, then recompute only the seasons it touched.

    Seasons of both the incoming rows and the versions they correct are recomputed
    from the store, so a correction replaces its earlier contribution instead of
    adding to it, and a replayed batch rewrites the same season folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _batch_folders(store)(batch, batch_id)
        stored = read_batches(batch.sparkSession, store, batch.schema)
        touched = stored.join(batch.select("resultId").distinct(), "resultId", "left_semi").select("raceId")
        seasons = [r[0] for r in with_season(touched, races).select("season").distinct().collect()]
        if seasons:
            table = championship_table(stored, races.where(C("year").isin(seasons)), "driverId")
            write_batches(table, standings, "season")

    return write


def stream_live_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(Layers.for_input(spark, source_dir), "live_standings")
    races = Feeds(spark, source_dir).races
    results = stream_feed(spark, feed_path(source_dir, "results"), schemas.RESULTS_DELIVERED)
    run_until_caught_up(
        results.writeStream.foreachBatch(standings_batches(races, paths.extra, paths.output)).option(
            "checkpointLocation", paths.checkpoint
        )
    )
    columns = championship_table(spark.createDataFrame([], schemas.RESULTS_DELIVERED), races, "driverId")
    return read_batches(spark, paths.output, columns.schema).select(*columns.columns)


def stream_lap_delivery_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(Layers.for_input(spark, source_dir), "lap_delivery_windows")
    laps = stream_feed(spark, feed_path(source_dir, "lap_times"), schemas.LAP_TIMES_DELIVERED)
    return latest_updates(delivery_windows(laps, Feeds(spark, source_dir).races), paths, ["race_id", "window_start"])


def stream_late_results_alerts(spark: SparkSession, source_dir: str, max_days: int = 7) -> DataFrame:
    results = stream_feed(spark, feed_path(source_dir, "results"), schemas.RESULTS_DELIVERED)
    alerts = late_result_alerts(results, Feeds(spark, source_dir).races, max_days)
    return _appended(alerts, StreamPaths(Layers.for_input(spark, source_dir), "late_results_alerts"))


def stream_lap_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the lap stream into accepted rows and a quarantine; return the quarantine."""
    paths = StreamPaths(Layers.for_input(spark, source_dir), "lap_quarantine")
    laps = stream_feed(spark, feed_path(source_dir, "lap_times"), schemas.LAP_TIMES_DELIVERED)
    split = lap_quarantine_split(laps, Feeds(spark, source_dir).races)
    accepted, quarantine = f"{paths.output}/accepted", f"{paths.output}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = cut_lineage(batch)  # split once, read twice
        _batch_folders(accepted)(checked.where(C("reason").isNull()).drop("reason"), batch_id)
        _batch_folders(quarantine)(checked.where(C("reason").isNotNull()), batch_id)
        discard(checked)

    run_until_caught_up(split.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint))
    return read_batches(spark, quarantine, split.schema).select(
        C("raceId").alias("race_id"), C("driverId").alias("driver_id"), "lap", "file_date", "reason"
    )
