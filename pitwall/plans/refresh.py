"""Running the layers: raw registration, a full refresh, and resuming a stopped refresh.

A refresh writes six processed tables and two marts. The folder of each version carries
the fingerprint of the inputs it was built from. A table counts as complete when a
committed version of the current inputs exists; resuming writes every other table anew
and names complete tables again that the catalog has forgotten.

The feeds may land in different formats: ``formats`` gives each feed's own, as a name or as
(name, reader options), and Parquet is the default.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.layers import Layers
from pitwall.operators import storage
from pitwall.operators.tables import (
    catalog_lock,
    create_namespace,
    newest_version,
    partition_inventory as inventory_of,
    point_table_at,
    read_version,
    table_detail as detail_of,
    write_version,
)
from pitwall.plans import ingest as ingest_jobs
from pitwall.plans import marts
from pitwall.plans.marts import read_mart
from pitwall.plans.standings import standings_of_latest_season
from pitwall.sources import feed_path, register_external_table, schemas

C = F.col

MART_TABLES = ("race_results", "drivers_constructors_results")
Formats = Mapping[str, "str | tuple[str, dict]"]


def register_raw(spark: SparkSession, source_dir: str, layers: Layers, formats: Formats = {}) -> DataFrame:
    """Create the three namespaces and register the six raw feeds as external tables.

    Returns one row per raw table with the row count a full scan of it gives.
    """
    create_namespace(spark, layers.raw_db)
    create_namespace(spark, layers.processed_db, layers.processed_root)
    create_namespace(spark, layers.presentation_db, layers.presentation_root)
    counts = []
    for name, schema in schemas.RAW_TABLE_SCHEMAS.items():
        table = layers.raw(name)
        fmt, options = _format(formats, name)
        with catalog_lock:
            register_external_table(spark, table, schema, feed_path(source_dir, name, fmt), fmt, **options)
            rows = spark.table(table)
        counts.append(rows.groupBy().count().select(F.lit(name).alias("table_name"), C("count").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def _format(formats: Formats, feed: str) -> tuple[str, dict]:
    own = formats.get(feed, "parquet")
    return (own, {}) if isinstance(own, str) else own


def input_tags(spark: SparkSession, source_dir: str, layers: Layers, formats: Formats = {}) -> dict[str, str]:
    """For every table, the tag of versions built from the feeds as they are now."""
    path = lambda feed: feed_path(source_dir, feed, _format(formats, feed)[0])
    feeds = {t: storage.fingerprint(spark, path(spec.feed)) for t, spec in ingest_jobs.SPECS.items()}
    inputs = {t: (t,) for t in feeds} | marts.MART_INPUTS
    return {t: _digest(layers.source_label, *(feeds[i] for i in used)) for t, used in inputs.items()}


def _digest(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _table_folder(layers: Layers, table: str) -> str:
    return layers.presentation_path(table) if table in MART_TABLES else layers.processed_path(table)


def _table_name(layers: Layers, table: str) -> str:
    return layers.presentation(table) if table in MART_TABLES else layers.processed(table)


def _write(spark: SparkSession, source_dir: str, layers: Layers, table: str, tags: Mapping[str, str], formats: Formats) -> None:
    if table in MART_TABLES:
        marts.write_mart(spark, layers, table, tags=tags)
    else:
        fmt, options = _format(formats, ingest_jobs.SPECS[table].feed)
        ingest_jobs.ingest_from_landing(spark, table, source_dir, layers, fmt, tags[table], **options)


def refresh(
    spark: SparkSession,
    source_dir: str,
    layers: Layers,
    resume: bool = False,
    tables: Collection[str] = (*ingest_jobs.REFRESH_TABLES, *MART_TABLES),
    force: Collection[str] = (),
    formats: Formats = {},
    tags: Mapping[str, str] | None = None,
) -> list[str]:
    """Write the processed tables and marts in ``tables``; with ``resume`` skip complete ones.

    Tables in ``force`` are rewritten even when complete. ``tags`` are those of ``input_tags``, if they are
    known. The processed tables are independent of each other, and so are the two marts, so each stage submits
    its writes as concurrent Spark jobs; the marts start after every processed table has committed, and
    read the versions built from the same feeds. Returns the tables written in this call.
    """
    create_namespace(spark, layers.processed_db, layers.processed_root)
    create_namespace(spark, layers.presentation_db, layers.presentation_root)
    tags = tags or input_tags(spark, source_dir, layers, formats)
    written: list[str] = []
    for stage in (ingest_jobs.SPECS, MART_TABLES):
        todo = []
        for table in [t for t in stage if t in tables]:
            folder = newest_version(spark, _table_folder(layers, table), tags[table]) if resume and table not in force else None
            if folder:
                point_table_at(spark, _table_name(layers, table), folder)
            else:
                todo.append(table)
        if not todo:
            continue
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            for future in [pool.submit(_write, spark, source_dir, layers, t, tags, formats) for t in todo]:
                future.result()
        written.extend(todo)
    return written


def ensure_current(spark: SparkSession, source_dir: str, layers: Layers, mart: str, rebuild: bool = False) -> dict[str, str]:
    """Bring ``mart`` up to date with the landing folder; returns the tags of the versions to read.

    A mart already built from the current files is kept unless ``rebuild`` is set. Otherwise it is
    written anew, and before it those of its inputs that are not up to date.
    """
    tags = input_tags(spark, source_dir, layers)
    complete = not rebuild and newest_version(spark, layers.presentation_path(mart), tags[mart])
    needed = (mart,) if complete else (mart, *marts.MART_INPUTS[mart])
    refresh(spark, source_dir, layers, resume=True, tables=needed, force=(mart,) if rebuild else (), tags=tags)
    return tags


def table_row_counts(spark: SparkSession, layers: Layers, tags: Mapping[str, str] = {}) -> DataFrame:
    """Rows of the eight tables of a refresh, in the versions with ``tags`` or else the newest."""
    read = lambda t: (read_mart if t in MART_TABLES else ingest_jobs.read_processed)(spark, layers, t, tags.get(t))
    parts = [
        read(t).groupBy().count().select(F.lit(t).alias("table_name"), C("count").alias("row_count"))
        for t in (*ingest_jobs.REFRESH_TABLES, *MART_TABLES)
    ]
    return reduce(DataFrame.unionByName, parts)


# Jobs over a landing folder ------------------------------------------------------------


def register_raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_raw(spark, source_dir, Layers.for_input(spark, source_dir))


def refresh_all_layers(
    spark: SparkSession,
    source_dir: str,
    layers: Layers | None = None,
    formats: Formats = {},
    tables: Collection[str] = ingest_jobs.REFRESH_TABLES,
) -> DataFrame:
    """Raw registration, the ingests of ``tables``, both marts; returns the latest-season standings."""
    layers = layers or Layers.for_input(spark, source_dir)
    register_raw(spark, source_dir, layers, formats).collect()
    tags = input_tags(spark, source_dir, layers, formats)
    refresh(spark, source_dir, layers, tables=(*tables, *MART_TABLES), formats=formats, tags=tags)
    return standings_of_latest_season(read_mart(spark, layers, "race_results", tags["race_results"]))


def resume_layer_refresh(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Finish a stopped refresh: rewrite missing, partial or stale tables, keep complete ones."""
    layers = layers or Layers.for_input(spark, source_dir)
    tags = input_tags(spark, source_dir, layers)
    refresh(spark, source_dir, layers, resume=True, tags=tags)
    return table_row_counts(spark, layers, tags)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` rows of the freshly written processed circuits table."""
    return ingest_jobs.ingest_circuits(spark, source_dir).limit(n)


def table_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format, partition columns, file count and size of the freshly written processed races table."""
    layers = Layers.for_input(spark, source_dir)
    ingest_jobs.ingest_from_landing(spark, "races", source_dir, layers)
    return detail_of(spark, layers.processed("races"))


def partition_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and files per season partition of the freshly written processed races table."""
    layers = Layers.for_input(spark, source_dir)
    ingest_jobs.ingest_from_landing(spark, "races", source_dir, layers)
    return inventory_of(spark, layers.processed("races")).select(
        C("race_year").cast("int").alias("race_year"), "row_count", "file_count"
    )


def export_by_season(spark: SparkSession, mart: DataFrame, folder: str) -> DataFrame:
    """Publish the mart's rows as a new version in ``folder``, one sub-folder per race_year; count rows per year read back."""
    back = read_version(spark, write_version(mart, folder, ("race_year",)), mart.schema)
    return back.groupBy(C("race_year").cast("int").alias("race_year")).agg(F.count("*").alias("row_count"))


def export_race_results_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = marts.race_results(spark, source_dir)
    layers = Layers.for_input(spark, source_dir)
    return export_by_season(spark, mart, layers.side_root("exports/race_results_by_season"))
