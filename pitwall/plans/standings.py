"""Leaderboards: season standings of drivers and teams.

Aggregations are plain ``groupBy``/``agg`` (partial aggregation before the shuffle);
ranks use the bounded competition-rank operator instead of a window over a whole
season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.layers import Layers
from pitwall.operators.ranking import competition_rank
from pitwall.operators.versions import valid_results, with_season
from pitwall.sources import Feeds

C = F.col

def wins_and_points(df: DataFrame, keys: list[str], wins: str = "wins", points: str = "points") -> DataFrame:
    """Wins (rows with position 1; NULL counts 0) and summed points (NULL if all NULL) per group."""
    return df.groupBy(*keys).agg(
        F.count(F.when(C("position") == 1, 1)).alias(wins),
        F.sum(C("points").cast("double")).alias(points),
    )


def latest_season_of(mart: DataFrame) -> DataFrame:
    """Rows of the mart's largest race_year, found by an uncorrelated scalar subquery.

    The subquery stays in the plan (no collect), and on a mart partitioned by
    race_year it becomes a partition filter, so only the newest season is read.
    """
    return mart.where(C("race_year") == mart.select(F.max("race_year")).scalar())


def standings_of_latest_season(mart: DataFrame) -> DataFrame:
    """Wins and points per driver name and team in the latest season, most wins first."""
    latest = latest_season_of(mart.select("race_year", "driver_name", "team", "position", "points"))
    return wins_and_points(latest, ["driver_name", "team"], "Wins", "Points").orderBy(
        C("Wins").desc(),
        C("Points").desc_nulls_last(),
        C("driver_name").asc_nulls_last(),
        C("team").asc_nulls_last(),
    )


def standings_of_every_season(mart: DataFrame) -> DataFrame:
    """The flagship standings for every season at once, with a competition rank per season."""
    table = wins_and_points(mart, ["race_year", "driver_name", "team"])
    ranked = competition_rank(table, ["race_year"], ["wins", "points"])
    return ranked.select("race_year", "driver_name", "team", "wins", "points", "standing")


def constructor_standings_of_latest_season(mart: DataFrame) -> DataFrame:
    """Wins and points per constructor id in the latest season of drivers_constructors_results."""
    latest = latest_season_of(mart.select("race_year", "constructor_id", "team", "position", "points"))
    table = wins_and_points(latest, ["constructor_id", "team"])
    ranked = competition_rank(table, [], ["wins", "points"])
    return ranked.select("constructor_id", "team", "wins", "points", "standing")


def championship_table(results: DataFrame, races: DataFrame, entrant: str) -> DataFrame:
    """Season championship from valid results per ``entrant`` id ('driverId' or 'constructorId').

    Points count NULL as 0; standing orders by points, then wins.
    """
    valid = with_season(valid_results(results.select("resultId", "raceId", entrant, "position", "points", "file_date")), races)
    out_key = "driver_id" if entrant == "driverId" else "constructor_id"
    aggs = [
        F.sum(F.coalesce(C("points").cast("double"), F.lit(0.0))).alias("points"),
        F.count(F.when(C("position") == 1, 1)).alias("wins"),
    ]
    if entrant == "driverId":
        aggs.append(F.count(F.when(C("position").between(1, 3), 1)).alias("podiums"))
    aggs.append(F.count("*").alias("entries"))
    table = valid.groupBy("season", C(entrant).alias(out_key)).agg(*aggs)
    ranked = competition_rank(table, ["season"], ["points", "wins"])
    return ranked.select("season", out_key, *[a for a in ("points", "wins", "podiums", "entries") if a in table.columns], "standing")


def top_drivers(results: DataFrame, races: DataFrame, k: int = 10) -> DataFrame:
    """Drivers whose championship standing is at most ``k``, ties at the cut included."""
    table = championship_table(results, races, "driverId")
    return table.where(C("standing") <= k).select("season", "driver_id", "points", "wins", "standing")


# Jobs over a landing folder ------------------------------------------------------------


def _current_mart(spark: SparkSession, source_dir: str, mart: str) -> DataFrame:
    """The presentation mart, rebuilt first only when it is missing or its inputs changed."""
    from pitwall.plans.marts import read_mart
    from pitwall.plans.refresh import ensure_current

    layers = Layers.for_input(spark, source_dir)
    tags = ensure_current(spark, source_dir, layers, mart)
    return read_mart(spark, layers, mart, tags[mart])


def latest_season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer the latest-season standings from the presentation race_results table."""
    return standings_of_latest_season(_current_mart(spark, source_dir, "race_results"))


def season_standings_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_of_every_season(_current_mart(spark, source_dir, "race_results"))


def latest_constructor_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    return constructor_standings_of_latest_season(_current_mart(spark, source_dir, "drivers_constructors_results"))


def driver_championship_table(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return championship_table(feeds.results, feeds.races, "driverId")


def constructor_championship_table(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return championship_table(feeds.results, feeds.races, "constructorId")


def top_drivers_per_season(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return top_drivers(feeds.results, feeds.races, k)
