"""Typed readers for the landed feeds and external raw-layer tables.

Feeds land as Parquet, CSV (with or without header) or JSON Lines; a feed may be a
single file or a folder of files. Every reader binds a declared schema, so nothing
is inferred, and text sources keep Spark's permissive parsing: an ill-typed field
becomes NULL while the rest of the row survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources import schemas

# Reader options each landing format needs by default.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true"},
    "csv_noheader": {"header": "false"},
    "json": {"multiLine": "false"},
}

#: Reader options for CSV with doubled quotes that keep every value as it was written: blanks, backslashes,
#: line breaks, and empty text (``""``) apart from a missing value (nothing). Files are then read whole, not split.
EXACT_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",
    "multiLine": "true",
}


def read_feed(spark: SparkSession, path: str, schema: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read one feed (file or folder) under a declared DDL schema."""
    spark_format, defaults = _resolve_format(fmt)
    merged = {**defaults, **{k: str(v) for k, v in options.items()}}
    return spark.read.format(spark_format).schema(schema).options(**merged).load(path)


def read_checked(spark: SparkSession, path: str, schema: str, fmt: str) -> DataFrame:
    """(row, damaged) for every line of a text feed of one record per line, read under a declared schema.

    ``damaged`` is the exact text of a line that doesn't fit the schema: not a JSON object, too few or too
    many CSV fields, or a value of another type. Other readers turn such values into NULL.
    For intact lines it is NULL. Missing and empty values are intact.
    """
    options = {"columnNameOfCorruptRecord": "_damaged", "mode": "PERMISSIVE"}
    line = F.col("value")
    if fmt == "csv_noheader":
        parsed = F.from_csv(line, f"{schema}, _damaged STRING", options | {"escape": '"'})
        row = F.col("parsed").dropFields("_damaged")
    else:
        # As a field of another object, a line can't go on behind its own.
        parsed = F.from_json(F.concat(F.lit('{"row":'), line, F.lit("}")), f"row STRUCT<{schema}>, _damaged STRING", options)
        row = F.col("parsed.row")
    broken = row.isNull() | F.col("parsed._damaged").isNotNull() | (F.trim(line) == "")
    return spark.read.text(path).withColumn("parsed", parsed).select(row.alias("row"), F.when(broken, line).alias("damaged"))


def feed_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of feed ``name`` inside a landing folder."""
    suffix = {"parquet": ".parquet", "csv": ".csv", "json": ".json"}.get(fmt, "")
    return f"{source_dir.rstrip('/')}/{name}{suffix}"


def delivered(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A feed with every delivered column, delivery day included."""
    return read_feed(spark, feed_path(source_dir, name, fmt), schemas.DELIVERED_SCHEMAS[name], fmt)


class Feeds:
    """Lazy access to the seven landed feeds of one landing folder."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.DELIVERED_SCHEMAS:
            return delivered(self.spark, self.source_dir, name, self.fmt)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return feed_path(self.source_dir, name, self.fmt)


def register_external_table(
    spark: SparkSession, table: str, schema: str, path: str, fmt: str = "parquet", **options
) -> None:
    """Drop any earlier definition of ``table`` and register the files at ``path`` under ``schema``.

    The table is external: dropping it later leaves the files where they are.
    """
    spark_format, defaults = _resolve_format(fmt)
    merged = {**defaults, **{k: str(v) for k, v in options.items()}}
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    opts = ", ".join(f"{k} '{_quote(v)}'" for k, v in merged.items())
    options_clause = f" OPTIONS ({opts})" if opts else ""
    spark.sql(
        f"CREATE TABLE {table} ({schema}) USING {spark_format}{options_clause} LOCATION '{_quote(path)}'"
    )


def _resolve_format(fmt: str) -> tuple[str, dict]:
    if fmt not in _FORMAT_OPTIONS:
        raise ValueError(f"unsupported landing format: {fmt}")
    spark_format = "csv" if fmt.startswith("csv") else fmt
    return spark_format, _FORMAT_OPTIONS[fmt]


def _quote(value: str) -> str:
    return str(value).replace("\\", "\\\\").replace("'", "\\'")
