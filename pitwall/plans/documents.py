"""Races as nested documents, for a website or a search index."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import full_name
from pitwall.layers import Layers
from pitwall.operators.tables import read_version, write_version
from pitwall.operators.versions import valid_results
from pitwall.plans.laps import distinct_laps
from pitwall.sources import Feeds

C = F.col


def documents_of(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per race with its entries in finishing order, each with its laps in order.

    ``feeds`` holds the raw races, circuits, results, drivers, constructors and lap_times. Laps are gathered per car, then
    cars and entries per race, so no list is longer than the document that holds it. Lists without members are empty.
    """
    laps = distinct_laps(feeds["lap_times"]).where(C("driverId").isNotNull()).groupBy("raceId", "driverId")
    laps = laps.agg(F.sort_array(F.collect_list(F.struct("lap", "position", "milliseconds"))).alias("laps"))
    no_laps = F.array().cast(laps.schema["laps"].dataType)
    laps = laps.groupBy("raceId").agg(F.map_from_entries(F.collect_list(F.struct("driverId", "laps"))).alias("laps_by_driver"))
    drivers = feeds["drivers"].select("driverId", full_name("name").alias("driver_name"))
    teams = feeds["constructors"].select("constructorId", C("name").alias("team"))
    cars = valid_results(feeds["results"]).join(drivers, "driverId", "left").join(teams, "constructorId", "left")
    entry = F.struct(
        C("resultId").alias("result_id"), C("driverId").alias("driver_id"), "driver_name", "team", "grid", "position", "points",
    )
    cars = cars.select("raceId", "positionOrder", entry.alias("entry"))
    placed = F.sort_array(F.collect_list(F.struct("positionOrder", C("entry.result_id").alias("result_id"), "entry")))
    laps_of = lambda entry: F.coalesce(F.element_at("laps_by_driver", entry.driver_id), no_laps)
    entries = cars.groupBy("raceId").agg(placed.alias("placed")).join(laps, "raceId", "left")
    entries = entries.select("raceId", F.transform("placed", lambda e: e.entry.withField("laps", laps_of(e.entry))).alias("entries"))
    circuits = feeds["circuits"].select("circuitId", C("name").alias("circuit"))
    races = feeds["races"].select("raceId", "circuitId", C("year").alias("season"), C("name").alias("race_name"))
    return races.join(circuits, "circuitId", "left").join(entries, "raceId", "left").select(
        C("raceId").alias("race_id"), "season", "race_name", "circuit",
        F.coalesce("entries", F.array().cast(entries.schema["entries"].dataType)).alias("entries"),
    )


def race_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the documents as JSON lines, in a new version of their folder, and return them as read back."""
    f = Feeds(spark, source_dir)
    found = documents_of({t: getattr(f, t) for t in ("races", "circuits", "results", "drivers", "constructors", "lap_times")})
    folder = Layers.for_input(spark, source_dir).side_root("exports/race_documents")
    return read_version(spark, write_version(found, folder, fmt="json"), found.schema, "json")
