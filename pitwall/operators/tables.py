"""Writing and inspecting stored tables.

Every write makes a new version folder under the table's path, and readers take the
newest committed one. Jobs that run side by side so never change files that another
reads. The catalog name is moved to a version once its write has committed. Earlier versions
stay until whoever runs the store removes them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from threading import Lock
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators import storage

# Moving a name takes two catalog steps; threads of one session take turns.
catalog_lock = Lock()


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog namespace if missing, optionally storing its tables under ``location``."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{clause}")


def write_table(
    df: DataFrame,
    table: str,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    tag: str = "",
) -> DataFrame:
    """Write a new version of ``table`` under ``path``, name it in the catalog and return its rows.

    ``tag`` marks what the version was made from, for ``newest_version``.
    """
    folder = write_version(df, path, partition_by, fmt, tag)
    point_table_at(df.sparkSession, table, folder, fmt)
    return read_version(df.sparkSession, folder, df.schema, fmt)


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet", tag: str = "") -> str:
    """Write ``df`` to a new folder under ``path`` and return the folder.

    With ``partition_by`` there is one sub-folder per value. The rows are rebalanced on the
    partition columns first so each value is written by few tasks into few files, while
    adaptive execution can still split a hot value across several tasks.
    """
    folder = f"{path.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{tag}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return folder


def newest_version(spark: SparkSession, path: str, tag: str | None = None) -> str | None:
    """The newest committed version under ``path``, of those with ``tag`` if one is given."""
    names = [n for n in storage.folders(spark, path) if n.count("-") == 2 and (tag is None or n.split("-")[1] == tag)]
    for name in sorted(names, reverse=True):
        folder = f"{path.rstrip('/')}/{name}"
        if storage.committed(spark, folder):
            return folder
    return None


def read_version(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The rows of a version, also when it has none, with columns in the order of ``schema``."""
    return spark.read.format(fmt).schema(schema).load(folder).select(*schema.names)


def point_table_at(spark: SparkSession, table: str, folder: str, fmt: str = "parquet") -> None:
    """Make catalog table ``table`` read the committed files in ``folder``; no files are touched.

    A table that reads them already stays as it is.
    """
    with catalog_lock:
        if spark.catalog.tableExists(table) and (_described(spark, table, "Location") or "").endswith(folder.split(":", 1)[-1]):
            return
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION '{folder}'")
        if any(c.isPartition for c in spark.catalog.listColumns(table)):
            spark.catalog.recoverPartitions(table)


def _table_files(spark: SparkSession, table: str) -> DataFrame:
    """One row per data file now holding the table's rows."""
    return (
        spark.table(table)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"))
        .distinct()
    )


def table_detail(spark: SparkSession, table: str) -> DataFrame:
    """Storage format, partition columns, data file count and total size of ``table``.

    Files are found through the scan's own metadata column, so only files that hold
    current rows count, never stale files of replaced partitions.
    """
    cols = spark.catalog.listColumns(table)
    partition_columns = [c.name for c in cols if c.isPartition]
    fmt = (_described(spark, table, "Provider") or "unknown").lower()
    files = _table_files(spark, table).agg(
        F.count("*").alias("num_files"), F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("size_in_bytes")
    )
    return files.select(
        F.lit(fmt).alias("format"),
        F.array(*[F.lit(c) for c in partition_columns]).cast("array<string>").alias("partition_columns"),
        F.col("num_files").cast("bigint").alias("num_files"),
        "size_in_bytes",
    )


def partition_inventory(spark: SparkSession, table: str) -> DataFrame:
    """Rows and data files per partition of a partitioned table."""
    cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if not cols:
        raise ValueError(f"{table} is not partitioned")
    return (
        spark.table(table)
        .select(*cols, F.col("_metadata.file_path").alias("file_path"))
        .groupBy(*cols)
        .agg(F.count("*").alias("row_count"), F.count_distinct("file_path").alias("file_count"))
    )


def _described(spark: SparkSession, table: str, what: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == what).collect()
    return rows[-1]["data_type"] if rows else None
