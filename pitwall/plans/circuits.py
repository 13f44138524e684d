"""Circuit and calendar questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.neighbours import nearest_neighbours
from pitwall.operators.versions import valid_results, with_season
from pitwall.sources import Feeds

C = F.col


def calendar(races: DataFrame, circuits: DataFrame) -> DataFrame:
    known = circuits.select(C("circuitId").alias("_circuit")).distinct().withColumn("_known", F.lit(True))
    r = races.join(known, races["circuitId"] == known["_circuit"], "left")
    return r.groupBy(C("year").alias("season")).agg(
        F.count("*").alias("races"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("circuitId").alias("circuits_used"),
        F.count(F.when(C("_known").isNull(), 1)).alias("unknown_circuit_races"),
    )


def history(circuits: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    hosted = races.groupBy(C("circuitId").alias("_c1")).agg(
        F.count("*").alias("races_hosted"), F.min("year").alias("first_season"), F.max("year").alias("last_season")
    )
    wins = valid_results(results.select("resultId", "raceId", "driverId", "position", "file_date")).where(C("position") == 1)
    r = races.select(C("raceId").alias("_race"), C("circuitId").alias("_c2"))
    winners = (
        wins.join(r, wins["raceId"] == r["_race"])
        .groupBy("_c2")
        .agg(F.count_distinct("driverId").alias("distinct_winners"))
    )
    c = circuits.select(C("circuitId").alias("circuit_id"), "name")
    out = c.join(hosted, c["circuit_id"] == hosted["_c1"], "left").join(winners, c["circuit_id"] == winners["_c2"], "left")
    return out.select(
        "circuit_id",
        "name",
        F.coalesce(C("races_hosted"), F.lit(0)).cast("bigint").alias("races_hosted"),
        "first_season",
        "last_season",
        F.coalesce(C("distinct_winners"), F.lit(0)).cast("bigint").alias("distinct_winners"),
    )


def nearest(circuits: DataFrame, k: int = 3) -> DataFrame:
    nn = nearest_neighbours(circuits, "circuitId", "lat", "lng", k)
    return nn.select(C("id").alias("circuit_id"), "neighbour_id", "rank", "distance_km")


def similar(results: DataFrame, races: DataFrame, min_shared: int = 10) -> DataFrame:
    """Pairs of circuits with ``min_shared`` common drivers, and how alike their drivers fare there.

    A driver's edge at a circuit is how much worse they finish there than on average. The similarity of two circuits is the
    correlation of their common drivers' edges, NULL if these are all equal at either. Results are averaged per driver and circuit
    before circuits are paired, so a driver gives at most one row per pair of circuits.
    """
    raced = with_season(valid_results(results), races, ("circuitId",))
    here = raced.groupBy("driverId", "circuitId").agg(F.sum("positionOrder").alias("places"), F.count("positionOrder").alias("n"))
    usual = here.groupBy("driverId").agg((F.sum("places") / F.sum("n")).alias("usual"))
    # Rounded, so that edges which are equal but for the order of additions stay equal.
    edges = here.where("n > 0").join(usual, "driverId").select("driverId", "circuitId", F.round(C("places") / C("n") - C("usual"), 9).alias("edge"))
    a, b = (edges.select("driverId", C("circuitId").alias(f"circuit_{x}"), C("edge").alias(x)) for x in "ab")
    pairs = a.join(b, "driverId").where("circuit_a < circuit_b").groupBy("circuit_a", "circuit_b")
    differ = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return pairs.agg(
        F.count("*").alias("shared_drivers"),
        F.when(differ, F.covar_pop("a", "b") / (F.stddev_pop("a") * F.stddev_pop("b"))).alias("similarity"),
    ).where(C("shared_drivers") >= min_shared)


# Jobs over a landing folder ------------------------------------------------------------


def season_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return calendar(f.races, f.circuits)


def circuit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return history(f.circuits, f.races, f.results)


def nearest_circuits(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return nearest(Feeds(spark, source_dir).circuits, k)


def similar_circuits(spark: SparkSession, source_dir: str, min_shared: int = 10) -> DataFrame:
    f = Feeds(spark, source_dir)
    return similar(f.results, f.races, min_shared)
