"""Data-quality jobs: validation with quarantine, dangling references, late deliveries,
duplicate people and spelling variants.

Checks against dimensions are joins to the dimension's distinct keys; counts of
dangling references are pre-aggregated per referenced value before the join, so a
large child table shrinks to one row per distinct id first.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType, StructType

from pitwall.functions import iso_date, name_part_key, spelling_key
from pitwall.layers import Layers
from pitwall.operators.tables import create_namespace, write_table
from pitwall.plans.ingest import SPECS
from pitwall.session import cut_lineage, discard
from pitwall.sources import Feeds, read_checked, schemas

C = F.col

RESULT_COLUMNS = [f.split(" ")[0] for f in schemas.RESULTS_DELIVERED.split(", ")]


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(C(key).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))


def check_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every results row with ``reason``: the first rule it fails, or NULL when it passes.

    Rules in order: 'repeat' (a second or later copy of an identical row),
    'unknown_race', 'unknown_driver', 'unknown_constructor', 'null_points'.
    """
    copies = Window.partitionBy(*RESULT_COLUMNS).orderBy(F.lit(1))
    r = results.select(*RESULT_COLUMNS).withColumn("_copy", F.row_number().over(copies))
    kr, kd, kc = _known(races, "raceId", "_race_ok"), _known(drivers, "driverId", "_driver_ok"), _known(
        constructors, "constructorId", "_team_ok"
    )
    j = (
        r.join(kr, r["raceId"] == kr["__race_ok_key"], "left")
        .join(kd, r["driverId"] == kd["__driver_ok_key"], "left")
        .join(kc, r["constructorId"] == kc["__team_ok_key"], "left")
    )
    reason = (
        F.when(C("_copy") > 1, "repeat")
        .when(C("_race_ok").isNull(), "unknown_race")
        .when(C("_driver_ok").isNull(), "unknown_driver")
        .when(C("_team_ok").isNull(), "unknown_constructor")
        .when(C("points").isNull(), "null_points")
    )
    return j.select(*RESULT_COLUMNS, reason.alias("reason"))


def validate_results_into(spark: SparkSession, feeds: Feeds, layers: Layers) -> DataFrame:
    """Write clean results and a quarantine of rejected rows with reasons; return the quarantine.

    The checked rows are written once, so both tables share one evaluation of the joins.
    """
    checked = cut_lineage(check_results(feeds.results, feeds.races, feeds.drivers, feeds.constructors))
    create_namespace(spark, layers.processed_db, layers.processed_root)
    clean = checked.where(C("reason").isNull()).select(*RESULT_COLUMNS)
    quarantine = checked.where(C("reason").isNotNull()).select(C("resultId").alias("result_id"), "file_date", "reason")
    write_table(clean, layers.processed("results_clean"), layers.processed_path("results_clean"))
    rejected = write_table(quarantine, layers.processed("results_quarantine"), layers.processed_path("results_quarantine"))
    discard(checked)
    return rejected


# (child feed, column, parent feed, parent key) for every reference between the feeds.
REFERENCES = [
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
]


def load_intact_lines(spark: SparkSession, feeds: Mapping[str, tuple[str, str]], layers: Layers) -> DataFrame:
    """Load text feeds into typed tables without the lines that don't fit, which go to the table ``damaged_lines``.

    ``feeds`` gives the path and format (``csv_noheader`` or ``json``) of each feed. Returns (feed, raw_line) of
    the damaged lines, repeats included; intact and damaged lines together are all lines.
    """
    create_namespace(spark, layers.processed_db, layers.processed_root)
    damaged = []
    for feed, (path, fmt) in feeds.items():
        checked = cut_lineage(read_checked(spark, path, SPECS[feed].schema, fmt))
        table = f"{feed}_intact"
        write_table(checked.where("damaged is null").select("row.*"), layers.processed(table), layers.processed_path(table))
        damaged.append(checked.where("damaged is not null").select(F.lit(feed).alias("feed"), C("damaged").alias("raw_line")))
    found = reduce(DataFrame.unionByName, damaged)
    return write_table(found, layers.processed("damaged_lines"), layers.processed_path("damaged_lines"))


def dangling_references(feeds: Feeds) -> DataFrame:
    """Rows, dangling rows and dangling distinct values for every reference between the feeds.

    Each child table is scanned once: its reference columns are stacked into
    (reference, value) rows and counted per value with a partial-then-final aggregate.
    All parents' keys are stacked the same way, so one join on (reference, value) and
    one aggregate per reference finish the report; nothing is split per reference.
    """
    children: dict[str, list[str]] = {}
    for child, col, _, _ in REFERENCES:
        children.setdefault(child, []).append(col)
    stacked = [
        getattr(feeds, child).select(
            F.explode(
                F.array(*[F.struct(F.lit(f"{child}.{col}").alias("reference"), C(col).cast("bigint").alias("value")) for col in cols])
            ).alias("r")
        ).select("r.*")
        for child, cols in children.items()
    ]
    values = reduce(DataFrame.unionByName, stacked).groupBy("reference", "value").agg(F.count("*").alias("n"))
    keys = reduce(
        DataFrame.unionByName,
        [
            getattr(feeds, parent).select(F.lit(f"{child}.{col}").alias("_reference"), C(key).cast("bigint").alias("_key"))
            for child, col, parent, key in REFERENCES
        ],
    ).distinct()
    j = values.join(keys, (values["reference"] == keys["_reference"]) & (values["value"] == keys["_key"]), "left")
    dangling = C("_key").isNull()
    stats = j.groupBy("reference").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(dangling, C("n")).otherwise(0)).alias("dangling_rows"),
        F.count(F.when(dangling & C("value").isNotNull(), 1)).alias("dangling_values"),
    )
    names = feeds.spark.createDataFrame([(f"{c}.{col}",) for c, col, _, _ in REFERENCES], "reference string")
    out = names.join(stats, "reference", "left")
    return out.select(
        "reference",
        *[F.coalesce(C(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "dangling_rows", "dangling_values")],
    )


def late_arrivals(feeds: Feeds, max_days: int = 7) -> DataFrame:
    r = feeds.races.where(C("date").isNotNull()).select(C("raceId").alias("_race"), C("year").alias("season"), "date")
    parts = []
    for feed in ("results", "qualifying", "lap_times"):
        rows = getattr(feeds, feed).select("raceId", "file_date")
        j = rows.join(r, rows["raceId"] == r["_race"]).select(
            "season", F.datediff("file_date", "date").alias("delay_days")
        )
        parts.append(
            j.where(C("delay_days") > max_days)
            .groupBy("season")
            .agg(F.count("*").alias("late_rows"), F.max("delay_days").cast("int").alias("max_delay_days"))
            .select(F.lit(feed).alias("feed"), "season", "late_rows", "max_delay_days")
        )
    return reduce(DataFrame.unionByName, parts)


def namesakes(drivers: DataFrame) -> DataFrame:
    """Pairs of driver records with the same normalised forename and surname."""
    keyed = drivers.where(
        C("name").isNotNull() & C("name.forename").isNotNull() & C("name.surname").isNotNull()
    ).select(
        "driverId",
        name_part_key("name.forename").alias("fkey"),
        name_part_key("name.surname").alias("skey"),
        iso_date("dob").alias("dob"),
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = a.join(
        b, (C("a.fkey") == C("b.fkey")) & (C("a.skey") == C("b.skey")) & (C("a.driverId") < C("b.driverId"))
    )
    same_dob: Column = F.coalesce(C("a.dob") == C("b.dob"), F.lit(False))
    return pairs.select(
        C("a.driverId").alias("driver_a"),
        C("b.driverId").alias("driver_b"),
        F.concat(C("a.fkey"), F.lit(" "), C("a.skey")).alias("name_key"),
        same_dob.alias("same_dob"),
    )


def nationality_spellings(drivers: DataFrame) -> DataFrame:
    return drivers.groupBy(spelling_key("nationality").alias("nationality_key")).agg(
        F.count("*").alias("drivers"), F.count_distinct("nationality").alias("spellings")
    )


# Jobs over a landing folder ------------------------------------------------------------


def column_profile(df: DataFrame) -> DataFrame:
    r"""Missing values, ``\N`` markers, exact distinct count and range of every column; structs give one row for each field.

    The table is read once: all columns are stacked as (column, value) and counted by value, first
    within each task, so a column's values are spread over all tasks and only counts are put together.
    Numbers compare by size, dates by day and text by code point.
    """
    fields = []
    for f in df.schema:
        inner = f.dataType.fields if isinstance(f.dataType, StructType) else []
        fields += [(f"{f.name}.{g.name}", C(f.name)[g.name], g.dataType) for g in inner] or [(f.name, C(f.name), f.dataType)]
    none = {"whole": F.lit(None).cast("bigint"), "real": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}

    def value(column: Column, kind: DataType) -> Column:
        if isinstance(kind, DateType):
            own = {"whole": F.unix_date(column).cast("bigint")}
        elif isinstance(kind, IntegralType):
            own = {"whole": column.cast("bigint")}
        else:
            own = {"real": column.cast("double")} if isinstance(kind, FractionalType) else {"text": column.cast("string")}
        return F.struct(*(c.alias(name) for name, c in (none | own).items()))

    stacked = df.select(F.posexplode(F.array(*(value(c, kind) for _, c, kind in fields))).alias("column", "v"))
    counted = stacked.groupBy("column", "v.whole", "v.real", "v.text").agg(F.count("*").alias("n"))
    filled = F.coalesce(C("whole").cast("string"), C("real").cast("string"), C("text")).isNotNull()
    order = F.when(filled, F.struct("whole", "real", "text"))
    found = counted.groupBy("column").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~filled, C("n"))).alias("null_count"),
        F.sum(F.when(C("text") == "\\N", C("n"))).alias("marker_count"),
        F.count(F.when(filled, 1)).alias("distinct_count"),
        F.min(order).alias("min_value"),
        F.max(order).alias("max_value"),
    )
    names = [(i, name, isinstance(kind, DateType)) for i, (name, _, kind) in enumerate(fields)]
    columns = df.sparkSession.createDataFrame(names, "column int, column_name string, is_date boolean")

    def written(v: str) -> Column:
        whole = F.when(C("is_date"), F.date_from_unix_date(C(v)["whole"].cast("int")).cast("string")).otherwise(C(v)["whole"].cast("string"))
        return F.coalesce(whole, C(v)["real"].cast("string"), C(v)["text"]).alias(v)

    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "marker_count", "distinct_count")]
    return columns.join(found, "column", "left").select("column_name", *counts, written("min_value"), written("max_value"))


def raw_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the seven feeds as delivered."""
    feeds = Feeds(spark, source_dir)
    profiles = [column_profile(getattr(feeds, t)).select(F.lit(t).alias("table_name"), "*") for t in schemas.DELIVERED_SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)


def validate_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_results_into(spark, Feeds(spark, source_dir), Layers.for_input(spark, source_dir))


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return dangling_references(Feeds(spark, source_dir))


def late_arrivals_report(spark: SparkSession, source_dir: str, max_days: int = 7) -> DataFrame:
    return late_arrivals(Feeds(spark, source_dir), max_days)


def duplicate_driver_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return namesakes(Feeds(spark, source_dir).drivers)


def nationality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return nationality_spellings(Feeds(spark, source_dir).drivers)
