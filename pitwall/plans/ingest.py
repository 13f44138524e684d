"""Raw feeds to processed tables.

The ingests differ only in data, so each is a declarative ``DatasetSpec`` (declared
schema, output expressions, partition columns) run by one generic ``ingest``. Each
spec compiles to a single aliased ``select``: renames never chain, so swapping two
names cannot produce duplicate columns, and Catalyst prunes the scan to the
columns the output needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import full_name, iso_date, race_timestamp, source_label
from pitwall.layers import Layers
from pitwall.operators.tables import create_namespace, newest_version, read_version, write_table
from pitwall.sources import feed_path, read_feed, schemas

C = F.col


@dataclass(frozen=True)
class DatasetSpec:
    """How one feed becomes one processed table."""

    feed: str
    table: str
    schema: str
    columns: Callable[[str], list[Column]]
    partition_by: tuple[str, ...] = field(default=())

    def transform(self, raw: DataFrame, label: str) -> DataFrame:
        return raw.select(*self.columns(label))


CIRCUITS = DatasetSpec(
    feed="circuits",
    table="circuits",
    schema=schemas.CIRCUITS,
    columns=lambda label: [
        C("circuitId").alias("circuit_id"),
        C("circuitRef").alias("circuit_ref"),
        C("name"),
        C("location"),
        C("country").alias("race_country"),
        C("lat").alias("latitude"),
        C("lng").alias("longitude"),
        C("alt").alias("altitude"),
        source_label(label),
    ],
)

RACES = DatasetSpec(
    feed="races",
    table="races",
    schema=schemas.RACES,
    columns=lambda label: [
        C("raceId").alias("race_id"),
        C("round"),
        C("circuitId").alias("circuit_id"),
        C("name"),
        race_timestamp("date", "time").alias("race_timestamp"),
        source_label(label),
        C("year").alias("race_year"),
    ],
    partition_by=("race_year",),
)

CONSTRUCTORS = DatasetSpec(
    feed="constructors",
    table="constructors",
    schema=schemas.CONSTRUCTORS,
    columns=lambda label: [
        C("constructorId").alias("constructor_id"),
        C("constructorRef").alias("constructor_ref"),
        C("name"),
        C("nationality"),
        source_label(label),
    ],
)

DRIVERS = DatasetSpec(
    feed="drivers",
    table="drivers",
    schema=schemas.DRIVERS,
    columns=lambda label: [
        C("driverId").alias("driver_id"),
        C("driverRef").alias("driver_ref"),
        C("number"),
        C("code"),
        full_name("name").alias("name"),
        iso_date("dob").alias("dob"),
        C("nationality"),
        source_label(label),
    ],
)

RESULTS = DatasetSpec(
    feed="results",
    table="results",
    schema=schemas.RESULTS,
    columns=lambda label: [
        C("resultId").alias("result_id"),
        C("raceId").alias("race_id"),
        C("driverId").alias("driver_id"),
        C("constructorId").alias("constructor_id"),
        C("position"),
        C("positionOrder").alias("position_order"),
        C("points"),
        C("laps"),
        C("time"),
        C("milliseconds"),
        C("fastestLap").alias("fastest_lap"),
        C("rank"),
        C("fastestLapTime"),
        C("fastestLapSpeed").alias("fastest_lap_speed"),
        C("statusId"),
        source_label(label),
    ],
)

LAP_TIMES = DatasetSpec(
    feed="lap_times",
    table="lap_times",
    schema=schemas.LAP_TIMES,
    columns=lambda label: [
        C("raceId").alias("race_id"),
        C("driverId").alias("driver_id"),
        C("lap"),
        C("position"),
        C("time"),
        C("milliseconds"),
        source_label(label),
    ],
)

QUALIFYING = DatasetSpec(
    feed="qualifying",
    table="qualifying",
    schema=schemas.QUALIFYING,
    columns=lambda label: [
        C("qualifyId").alias("qualify_id"),
        C("raceId").alias("race_id"),
        C("driverId").alias("driver_id"),
        C("constructorId").alias("constructor_id"),
        C("number"),
        C("position"),
        C("q1"),
        C("q2"),
        C("q3"),
        source_label(label),
    ],
)

SPECS = {s.table: s for s in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, LAP_TIMES, QUALIFYING)}
# The six tables a full refresh ingests, in the project's order.
REFRESH_TABLES = ("circuits", "races", "constructors", "drivers", "results", "lap_times")


def ingest(
    spark: SparkSession,
    spec: DatasetSpec,
    raw_path: str,
    layers: Layers,
    fmt: str = "parquet",
    tag: str = "",
    **reader_options,
) -> DataFrame:
    """Read one feed under its declared schema and write its processed table anew."""
    create_namespace(spark, layers.processed_db, layers.processed_root)
    raw = read_feed(spark, raw_path, spec.schema, fmt, **reader_options)
    out = spec.transform(raw, layers.source_label)
    return write_table(out, layers.processed(spec.table), layers.processed_path(spec.table), spec.partition_by, tag=tag)


def read_processed(spark: SparkSession, layers: Layers, table: str, tag: str | None = None) -> DataFrame:
    """The newest committed version of a processed table, of those with ``tag`` if one is given."""
    spec = SPECS[table]
    folder = newest_version(spark, layers.processed_path(table), tag)
    if folder is None:
        raise ValueError(f"{table} has not been written under {layers.processed_root}")
    return read_version(spark, folder, spec.transform(spark.createDataFrame([], spec.schema), layers.source_label).schema)


def ingest_from_landing(
    spark: SparkSession, table: str, source_dir: str, layers: Layers | None = None, fmt: str = "parquet", tag: str = "", **reader_options
) -> DataFrame:
    """Ingest feed ``table`` from a landing folder into the processed layer."""
    layers = layers or Layers.for_input(spark, source_dir)
    spec = SPECS[table]
    return ingest(spark, spec, feed_path(source_dir, spec.feed, fmt), layers, fmt, tag, **reader_options)


def ingest_circuits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed circuits: renamed columns, no url, stamped with the source label."""
    return ingest_from_landing(spark, "circuits", source_dir)


def ingest_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed races: date and start time merged into a UTC timestamp, one folder per season."""
    return ingest_from_landing(spark, "races", source_dir)


def ingest_constructors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed constructors: renamed keys, no url, stamped."""
    return ingest_from_landing(spark, "constructors", source_dir)


def ingest_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed drivers: full name from the name struct, parsed birth date, stamped."""
    return ingest_from_landing(spark, "drivers", source_dir)


def ingest_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed results: seven renames, car number, grid and position text dropped, stamped."""
    return ingest_from_landing(spark, "results", source_dir)


def ingest_lap_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed lap times: the folder of lap files as one table, keys renamed, stamped."""
    return ingest_from_landing(spark, "lap_times", source_dir)


def ingest_qualifying(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed qualifying: keys renamed to the processed naming, stamped."""
    return ingest_from_landing(spark, "qualifying", source_dir)
