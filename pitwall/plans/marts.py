"""Presentation marts: every processed result labelled with its dimensions.

Both marts are chains of single-key inner equi-joins of the results fact to small
dimension tables. No join hint is forced: the dimensions grow with the data, so
Spark chooses broadcast or sort-merge from their sizes at run time (adaptive
execution re-plans once the real sizes are known). Only the needed dimension
columns are selected, so the scans read nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.layers import Layers
from pitwall.operators.tables import create_namespace, newest_version, read_version, write_table, write_version
from pitwall.operators.versions import bag_changes
from pitwall.plans import ingest as ingest_jobs
from pitwall.session import new_folder
from pitwall.sources import Feeds

C = F.col

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "fastest_lap", "race_time", "points", "position", "created_date",
]
DRIVERS_CONSTRUCTORS_COLUMNS = [
    "driver_id", "constructor_id", "points", "position", "driver_name", "team", "race_year", "created_date",
]


def build_race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    as_of: Column | None = None,
) -> DataFrame:
    """Label each processed result with its race, season, circuit location, driver and team.

    Any unmatched or NULL key drops the row; ``created_date`` is one timestamp per run.
    """
    race_dim = races.select("race_id", "race_year", C("name").alias("race_name"), C("race_timestamp").alias("race_date"), "circuit_id")
    circuit_dim = circuits.select("circuit_id", C("location").alias("circuit_location"))
    driver_dim = drivers.select(
        "driver_id", C("name").alias("driver_name"), C("number").alias("driver_number"), C("nationality").alias("driver_nationality")
    )
    team_dim = constructors.select("constructor_id", C("name").alias("team"))
    fact = results.select(
        "race_id", "driver_id", "constructor_id", "fastest_lap", C("time").alias("race_time"), "points", "position"
    )
    races_at_circuits = race_dim.join(circuit_dim, "circuit_id", "inner")
    joined = (
        fact.join(races_at_circuits, "race_id", "inner")
        .join(driver_dim, "driver_id", "inner")
        .join(team_dim, "constructor_id", "inner")
    )
    stamp = as_of if as_of is not None else F.current_timestamp()
    return joined.select(*RACE_RESULTS_COLUMNS[:-1], stamp.cast("timestamp").alias("created_date"))


def build_drivers_constructors_results(
    results: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    races: DataFrame,
    as_of: Column | None = None,
) -> DataFrame:
    """Label each processed result with driver name, team and season, keeping the ids.

    Circuits are not read, so a race at an unknown circuit still counts. Nothing is aggregated.
    """
    fact = results.select("race_id", "driver_id", "constructor_id", "points", "position")
    driver_dim = drivers.select("driver_id", C("name").alias("driver_name"))
    team_dim = constructors.select("constructor_id", C("name").alias("team"))
    race_dim = races.select("race_id", "race_year")
    joined = (
        fact.join(driver_dim, "driver_id", "inner")
        .join(team_dim, "constructor_id", "inner")
        .join(race_dim, "race_id", "inner")
    )
    stamp = as_of if as_of is not None else F.current_timestamp()
    return joined.select(*DRIVERS_CONSTRUCTORS_COLUMNS[:-1], stamp.cast("timestamp").alias("created_date"))


def write_race_results(spark: SparkSession, layers: Layers, as_of: Column | None = None) -> DataFrame:
    """Write the presentation race_results table anew from the processed tables."""
    return write_mart(spark, layers, "race_results", as_of)


def write_drivers_constructors_results(spark: SparkSession, layers: Layers, as_of: Column | None = None) -> DataFrame:
    """Write the presentation drivers_constructors_results table anew from the processed tables."""
    return write_mart(spark, layers, "drivers_constructors_results", as_of)


def write_mart(spark: SparkSession, layers: Layers, mart: str, as_of: Column | None = None, tags: Mapping[str, str] = {}) -> DataFrame:
    """Write ``mart`` anew from the processed tables, those marked with their tags in ``tags`` where it names them.

    Marts have one folder per season, so the latest-season standings read only the newest.
    """
    rows = BUILDERS[mart](*(ingest_jobs.read_processed(spark, layers, t, tags.get(t)) for t in MART_INPUTS[mart]), as_of)
    create_namespace(spark, layers.presentation_db, layers.presentation_root)
    return write_table(rows, layers.presentation(mart), layers.presentation_path(mart), ("race_year",), tag=tags.get(mart, ""))


def read_mart(spark: SparkSession, layers: Layers, mart: str, tag: str | None = None) -> DataFrame:
    """The newest committed version of a mart, of those with ``tag`` if one is given."""
    folder = newest_version(spark, layers.presentation_path(mart), tag)
    if folder is None:
        raise ValueError(f"{mart} has not been written under {layers.presentation_root}")
    specs = [ingest_jobs.SPECS[t] for t in MART_INPUTS[mart]]
    empty = [s.transform(spark.createDataFrame([], s.schema), layers.source_label) for s in specs]
    return read_version(spark, folder, BUILDERS[mart](*empty).schema)


def read_race_results(spark: SparkSession, layers: Layers) -> DataFrame:
    return read_mart(spark, layers, "race_results")


def read_drivers_constructors_results(spark: SparkSession, layers: Layers) -> DataFrame:
    return read_mart(spark, layers, "drivers_constructors_results")


BUILDERS = {"race_results": build_race_results, "drivers_constructors_results": build_drivers_constructors_results}
MART_INPUTS = {
    "race_results": ("results", "races", "circuits", "drivers", "constructors"),
    "drivers_constructors_results": ("results", "drivers", "constructors", "races"),
}


def race_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the race_results mart from ``source_dir`` (refreshing stale inputs) and read it back."""
    from pitwall.plans.refresh import ensure_current

    layers = Layers.for_input(spark, source_dir)
    tags = ensure_current(spark, source_dir, layers, "race_results", rebuild=True)
    return read_mart(spark, layers, "race_results", tags["race_results"])


def drivers_constructors_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the drivers_constructors_results mart (refreshing stale inputs) and read it back."""
    from pitwall.plans.refresh import ensure_current

    layers = Layers.for_input(spark, source_dir)
    tags = ensure_current(spark, source_dir, layers, "drivers_constructors_results", rebuild=True)
    return read_mart(spark, layers, "drivers_constructors_results", tags["drivers_constructors_results"])


def mart_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What corrected results changed in the race_results mart, as rows added and removed between two stored versions.

    The old version holds every result as first delivered, the new one as last delivered.
    """
    feeds = {t: getattr(Feeds(spark, source_dir), t) for t in MART_INPUTS["race_results"]}
    deliveries, path = Window.partitionBy("resultId"), new_folder(spark)
    versions = []
    for chosen in (F.min, F.max):
        rows = feeds["results"].withColumn("_day", chosen("file_date").over(deliveries)).where(C("file_date").eqNullSafe(C("_day")))
        inputs = [ingest_jobs.SPECS[t].transform(df, "") for t, df in (feeds | {"results": rows}).items()]
        mart = build_race_results(*inputs)
        versions.append(read_version(spark, write_version(mart, path, ("race_year",)), mart.schema).drop("created_date"))
    return bag_changes(*versions)
