"""Analytics over race results.

Most questions start from *valid results*: for every resultId only the row of its
latest delivery (``valid_results``), optionally matched to its race for the season.
Per-group aggregates run as partial + final hash aggregates; sequence questions
(streaks, running totals, form) use windows partitioned by one driver, whose size
is bounded by a career, never by the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import full_name, iso_date, race_time_kind, race_time_ms, spelling_key
from pitwall.operators.versions import valid_results, with_season
from pitwall.sources import Feeds

C = F.col


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _points0() -> Column:
    return F.coalesce(C("points").cast("double"), F.lit(0.0))


def _entry_order(*partition: str) -> Window:
    """A driver's entries in calendar order: race date (NULL last), raceId, resultId."""
    return Window.partitionBy(*partition).orderBy(C("date").asc_nulls_last(), C("raceId"), C("resultId"))


def valid_with_races(results: DataFrame, races: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return with_season(valid_results(results), races, extra)


# Single-race facts ----------------------------------------------------------------------


def race_winners_of(results: DataFrame, races: DataFrame) -> DataFrame:
    """Winner of every race in races: count of first places and the lowest-resultId winner."""
    wins = (
        valid_results(results)
        .where(C("position") == 1)
        .groupBy("raceId")
        .agg(
            F.count("*").alias("winner_count"),
            F.min(F.struct("resultId", "driverId", "constructorId", "milliseconds")).alias("w"),
        )
    )
    r = races.select("raceId", C("year").alias("season"), C("date").alias("race_date"))
    return r.join(wins, "raceId", "left").select(
        C("raceId").alias("race_id"),
        "season",
        "race_date",
        F.coalesce(C("winner_count"), F.lit(0)).cast("bigint").alias("winner_count"),
        C("w.driverId").alias("winner_driver_id"),
        C("w.constructorId").alias("winner_constructor_id"),
        C("w.milliseconds").alias("winner_ms"),
    )


def podium_finishes_of(results: DataFrame) -> DataFrame:
    """Every valid result placed first to third."""
    return (
        valid_results(results)
        .where(C("position").between(1, 3))
        .select(
            C("resultId").alias("result_id"),
            C("raceId").alias("race_id"),
            C("driverId").alias("driver_id"),
            C("constructorId").alias("constructor_id"),
            "position",
            "points",
        )
    )


def race_durations(results: DataFrame) -> DataFrame:
    """Race time text parsed into milliseconds and checked against the milliseconds column.

    A gap becomes a race time by adding the race's total, when the race has exactly one.
    """
    parsed = (
        valid_results(results)
        .select("resultId", "raceId", "milliseconds", race_time_kind("time").alias("kind"), race_time_ms("time").alias("parsed_ms"))
        .where(C("kind").isNotNull())
    )
    totals = (
        parsed.where(C("kind") == "total")
        .groupBy(C("raceId").alias("_race"))
        .agg(F.count("*").alias("_totals"), F.max("parsed_ms").alias("_total_ms"))
    )
    joined = parsed.join(totals, parsed["raceId"] == totals["_race"], "left")
    race_ms = F.when(C("kind") == "total", C("parsed_ms")).when(C("_totals") == 1, C("_total_ms") + C("parsed_ms"))
    return joined.select(
        C("resultId").alias("result_id"),
        C("raceId").alias("race_id"),
        "kind",
        C("parsed_ms").cast("bigint").alias("parsed_ms"),
        race_ms.cast("bigint").alias("race_ms"),
        F.coalesce(race_ms == C("milliseconds"), F.lit(False)).alias("consistent"),
    )


def result_versions(results: DataFrame) -> DataFrame:
    """Latest delivered version of every resultId, with the number of distinct delivery days."""
    w = Window.partitionBy("resultId")
    ranked = results.select(
        "*",
        F.row_number().over(w.orderBy(C("file_date").desc_nulls_last())).alias("_rn"),
        F.size(F.collect_set("file_date").over(w)).cast("bigint").alias("versions"),
    )
    return ranked.where("_rn = 1").drop("_rn")


# Season aggregates ----------------------------------------------------------------------


def pole_to_win_rate(results: DataFrame, races: DataFrame) -> DataFrame:
    per_race = valid_with_races(results, races).groupBy("season", "raceId").agg(
        F.max((C("grid") == 1).cast("int")).alias("has_pole"),
        F.max(((C("grid") == 1) & (C("position") == 1)).cast("int")).alias("pole_won"),
    )
    return (
        per_race.groupBy("season")
        .agg(_count_if(C("has_pole") == 1).alias("pole_races"), _count_if(C("pole_won") == 1).alias("pole_wins"))
        .where(C("pole_races") > 0)
        .select("season", "pole_races", "pole_wins", (C("pole_wins") / C("pole_races")).alias("rate"))
    )


def positions_gained_of(results: DataFrame, races: DataFrame) -> DataFrame:
    counted = valid_with_races(results, races).where((C("grid") > 0) & C("position").isNotNull())
    gain = C("grid") - C("position")
    return counted.groupBy("season", C("driverId").alias("driver_id")).agg(
        F.count("*").alias("starts"), F.avg(gain.cast("double")).alias("avg_gain"), F.max(gain).alias("best_gain")
    )


def dnf_rate(results: DataFrame, races: DataFrame) -> DataFrame:
    return (
        valid_with_races(results, races)
        .groupBy("season", C("constructorId").alias("constructor_id"))
        .agg(F.count("*").alias("entries"), _count_if(C("position").isNull()).alias("not_classified"))
        .withColumn("rate", C("not_classified") / C("entries"))
    )


def status_breakdown(results: DataFrame, races: DataFrame) -> DataFrame:
    counts = valid_with_races(results, races).groupBy("season", C("statusId").alias("status_id")).agg(
        F.count("*").alias("entries")
    )
    # The window runs over the few status codes of one season, not over results.
    season_total = F.sum("entries").over(Window.partitionBy("season"))
    return counts.withColumn("share", C("entries") / season_total)


def driver_team_history_of(results: DataFrame, races: DataFrame) -> DataFrame:
    return (
        valid_with_races(results, races)
        .groupBy(C("driverId").alias("driver_id"), "season")
        .agg(F.array_sort(F.collect_set("constructorId")).alias("teams"), F.count("*").alias("entries"))
        .select("driver_id", "season", "teams", F.size("teams").alias("n_teams"), "entries", (F.size("teams") > 1).alias("changed_team"))
    )


def nationality_wins(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    d = drivers.select(C("driverId").alias("_driver"), spelling_key("nationality").alias("nationality_key"))
    v = valid_with_races(results, races)
    joined = v.join(d, v["driverId"] == d["_driver"], "inner")
    podium = C("position").between(1, 3)
    return (
        joined.groupBy("season", "nationality_key")
        .agg(
            _count_if(C("position") == 1).alias("wins"),
            _count_if(podium).alias("podiums"),
            F.count_distinct(F.when(podium, C("driverId"))).alias("drivers"),
        )
        .where(C("podiums") > 0)
    )


# Careers -----------------------------------------------------------------------------------


def driver_careers(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    v = valid_results(results)
    r = races.select(C("raceId").alias("_race"), "year")
    careers = (
        v.join(r, v["raceId"] == r["_race"], "left")
        .groupBy(C("driverId").alias("driver_id"))
        .agg(
            F.count("*").alias("entries"),
            _count_if(C("position") == 1).alias("wins"),
            _count_if(C("position").between(1, 3)).alias("podiums"),
            _count_if(C("grid") == 1).alias("poles"),
            F.sum(_points0()).alias("points"),
            F.min("position").alias("best_finish"),
            F.min("year").alias("first_season"),
            F.max("year").alias("last_season"),
        )
    )
    names = drivers.select(C("driverId").alias("_driver"), full_name("name").alias("driver_name"))
    return careers.join(names, careers["driver_id"] == names["_driver"], "left").select(
        "driver_id", "driver_name", "entries", "wins", "podiums", "poles", "points", "best_finish", "first_season", "last_season"
    )


def constructor_careers(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    v = valid_results(results)
    r = races.select(C("raceId").alias("_race"), "year")
    careers = (
        v.join(r, v["raceId"] == r["_race"], "left")
        .groupBy(C("constructorId").alias("constructor_id"))
        .agg(
            F.count("*").alias("entries"),
            _count_if(C("position") == 1).alias("wins"),
            F.sum(_points0()).alias("points"),
            F.count_distinct("year").alias("seasons"),
            F.min("year").alias("first_season"),
            F.max("year").alias("last_season"),
        )
    )
    names = constructors.select(C("constructorId").alias("_team"), C("name").alias("team"))
    return careers.join(names, careers["constructor_id"] == names["_team"], "left").select(
        "constructor_id", "team", "entries", "wins", "points", "seasons", "first_season", "last_season"
    )


def youngest_winners_of(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    wins = valid_results(results).where(C("position") == 1).select("raceId", "driverId")
    r = races.where(C("date").isNotNull()).select(C("raceId").alias("_race"), C("year").alias("season"), "date")
    d = drivers.select(C("driverId").alias("_driver"), iso_date("dob").alias("dob")).where(C("dob").isNotNull())
    counted = wins.join(r, wins["raceId"] == r["_race"]).join(d, wins["driverId"] == d["_driver"])
    best = counted.groupBy("season").agg(
        F.min(F.struct(F.datediff("date", "dob").alias("age_days"), "raceId", "driverId")).alias("b")
    )
    return best.select(
        "season", C("b.driverId").alias("driver_id"), C("b.raceId").alias("race_id"), C("b.age_days").cast("int").alias("age_days")
    )


# Sequences of entries ---------------------------------------------------------------------


def _entries(results: DataFrame, races: DataFrame) -> DataFrame:
    return valid_with_races(results, races, ("date",))


def rolling_form(results: DataFrame, races: DataFrame, entries: int = 5) -> DataFrame:
    w = _entry_order("driverId").rowsBetween(-(entries - 1), 0)
    e = _entries(results, races)
    return e.select(
        C("resultId").alias("result_id"),
        C("driverId").alias("driver_id"),
        C("raceId").alias("race_id"),
        F.sum(_points0()).over(w).alias("form_points"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_entries"),
    )


def first_wins(results: DataFrame, races: DataFrame) -> DataFrame:
    e = _entries(results, races).withColumn("_idx", F.row_number().over(_entry_order("driverId")))
    first = (
        e.where(C("position") == 1)
        .groupBy("driverId")
        .agg(F.min(F.struct("_idx", "raceId", "date")).alias("f"))
    )
    return first.select(
        C("driverId").alias("driver_id"),
        C("f.raceId").alias("first_win_race_id"),
        C("f.date").alias("first_win_date"),
        (C("f._idx") - 1).cast("bigint").alias("entries_before"),
    )


def longest_win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Longest run of consecutive winning entries per driver (gaps-and-islands)."""
    order = _entry_order("driverId")
    e = _entries(results, races).withColumn("_idx", F.row_number().over(order))
    wins = e.where(C("position") == 1).withColumn(
        "_island", C("_idx") - F.row_number().over(Window.partitionBy("driverId").orderBy("_idx"))
    )
    streaks = wins.groupBy("driverId", "_island").agg(
        F.count("*").alias("length"),
        F.min(F.struct("_idx", "raceId")).alias("first"),
        F.max(F.struct("_idx", "raceId")).alias("last"),
    )
    best = streaks.groupBy("driverId").agg(
        F.max(F.struct(C("length"), (-C("first._idx")).alias("neg_start"), C("first.raceId").alias("start"), C("last.raceId").alias("end"))).alias("b")
    )
    return best.select(
        C("driverId").alias("driver_id"),
        C("b.length").cast("int").alias("longest_streak"),
        C("b.start").alias("start_race_id"),
        C("b.end").alias("end_race_id"),
    )


def points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running season points of each driver after each of its races, in calendar order."""
    e = _entries(results, races)
    w = Window.partitionBy("season", "driverId").orderBy(C("date").asc_nulls_last(), C("raceId")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return e.select(
        "season",
        C("raceId").alias("race_id"),
        C("resultId").alias("result_id"),
        C("driverId").alias("driver_id"),
        _points0().alias("race_points"),
        F.sum(_points0()).over(w).alias("cumulative_points"),
        "date",
    )


def _season_race_order(progress: DataFrame) -> DataFrame:
    """Index of each race with valid results inside its season (the window spans one season's races)."""
    races = progress.select("season", "race_id", "date").distinct()
    w = Window.partitionBy("season").orderBy(C("date").asc_nulls_last(), C("race_id"))
    return races.select("season", "race_id", F.row_number().over(w).alias("race_idx"))


def _driver_totals(results: DataFrame, races: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (season, driver, race) the driver's total after that race, and the season's race order."""
    progress = points_progression(results, races)
    order = _season_race_order(progress)
    totals = (
        progress.groupBy("season", "driver_id", "race_id")
        .agg(F.max("cumulative_points").alias("total"))
        .join(order, ["season", "race_id"])
    )
    nxt = F.lead("race_idx").over(Window.partitionBy("season", "driver_id").orderBy("race_idx"))
    last_idx = F.max("race_idx").over(Window.partitionBy("season"))
    totals = totals.select("*", (F.coalesce(nxt, last_idx + 1) - 1).alias("until_idx"))
    return totals, order


def championship_leaders(results: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers leading the points table after every race of every season (ties give several rows).

    A driver's total holds from its race until its next race. When no points are
    negative, totals never fall, so the leading total after race R is the running
    maximum of all totals reached so far, and the leaders are the drivers whose
    current total equals it: an equi-join on (season, total) plus an index range.
    """
    totals, order = _driver_totals(results, races)
    negative = results.where(C("points") < 0).limit(1).count() > 0
    if not negative:
        best_at_race = totals.groupBy("season", "race_idx").agg(F.max("total").alias("best"))
        running = Window.partitionBy("season").orderBy("race_idx").rowsBetween(Window.unboundedPreceding, 0)
        leader = best_at_race.select("season", "race_idx", F.max("best").over(running).alias("lead_total"))
    else:
        stab = totals.alias("t").join(
            order.alias("o"),
            (C("t.season") == C("o.season")) & C("o.race_idx").between(C("t.race_idx"), C("t.until_idx")),
        )
        leader = stab.groupBy(C("o.season").alias("season"), C("o.race_idx").alias("race_idx")).agg(
            F.max("t.total").alias("lead_total")
        )
    lead = leader.join(order, ["season", "race_idx"]).select(
        C("season").alias("l_season"), C("race_idx").alias("l_idx"), C("race_id").alias("l_race"), "lead_total"
    )
    matched = totals.join(
        lead,
        (totals["season"] == lead["l_season"])
        & (totals["total"] == lead["lead_total"])
        & lead["l_idx"].between(totals["race_idx"], totals["until_idx"]),
    )
    return matched.select(
        C("season"), C("l_race").alias("race_id"), "driver_id", C("total").alias("cumulative_points")
    )


def championship_clinches(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, the first race after which the eventual champion could no longer be caught.

    The most a driver can still gain is the sum, over the season's remaining races, of
    the largest points any single result scored in that race. The champion is the
    season's points leader (ties broken by wins, then lower driverId). The title is
    clinched after race R when the champion's total exceeds every rival's total plus
    what remains; ``clinch_race_id`` is NULL when that only happens at the final race
    with a margin of zero or less.
    """
    from pitwall.plans.standings import championship_table

    totals, order = _driver_totals(results, races)
    table = championship_table(results, races, "driverId")
    champ = table.groupBy("season").agg(
        F.min(F.struct(C("standing"), -C("wins"), C("driver_id"))).alias("c")
    ).select("season", C("c.driver_id").alias("champion_id"))
    v = valid_with_races(results, races)
    race_max = v.groupBy(C("raceId").alias("race_id")).agg(F.max(_points0()).alias("race_max"))
    remaining = order.join(race_max, "race_id").select(
        "season",
        "race_idx",
        "race_id",
        F.coalesce(
            F.sum("race_max").over(
                Window.partitionBy("season").orderBy("race_idx").rowsBetween(1, Window.unboundedFollowing)
            ),
            F.lit(0.0),
        ).alias("remaining_max"),
    )
    t = totals.join(champ, "season")
    champ_rows = t.where(C("driver_id") == C("champion_id"))
    rival_rows = t.where(C("driver_id") != C("champion_id"))
    # Totals never fall, so a rival's best total after R is the running maximum of totals so far.
    rival_best = rival_rows.groupBy("season", "race_idx").agg(F.max("total").alias("best"))
    champ_total = champ_rows.select("season", "race_idx", "until_idx", C("total").alias("champ_total"))
    running = Window.partitionBy("season").orderBy("race_idx").rowsBetween(Window.unboundedPreceding, 0)
    timeline = (
        remaining.join(rival_best, ["season", "race_idx"], "left")
        .withColumn("rival_total", F.coalesce(F.max("best").over(running), F.lit(0.0)))
        .join(
            champ_total.withColumnRenamed("race_idx", "c_idx").withColumnRenamed("season", "c_season"),
            (C("season") == C("c_season")) & C("race_idx").between(C("c_idx"), C("until_idx")),
            "left",
        )
        .withColumn("champ_total", F.coalesce(C("champ_total"), F.lit(0.0)))
        .withColumn("margin", C("champ_total") - C("rival_total") - C("remaining_max"))
    )
    first = timeline.where(C("margin") > 0).groupBy("season").agg(
        F.min(F.struct("race_idx", "race_id", "champ_total", "rival_total", "remaining_max")).alias("f")
    )
    n_races = order.groupBy("season").agg(F.max("race_idx").alias("season_races"))
    return (
        champ.join(n_races, "season")
        .join(first, "season", "left")
        .select(
            "season",
            C("champion_id").alias("champion_driver_id"),
            C("f.race_id").alias("clinch_race_id"),
            C("f.race_idx").cast("int").alias("clinch_race_number"),
            C("season_races").cast("int").alias("season_races"),
            (C("season_races") - C("f.race_idx")).cast("int").alias("races_remaining"),
            C("f.champ_total").alias("champion_points"),
            C("f.rival_total").alias("best_rival_points"),
            C("f.remaining_max").alias("points_still_available"),
        )
    )


def season_points_grid_of(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per (season, driver) with one points column per round number.

    Several series share a season, so a round number may cover several races; their
    points add up. The pivot values are the distinct round numbers, a small list.
    """
    v = valid_with_races(results, races, ("round",))
    rounds = sorted(r["round"] for r in v.select("round").where(C("round").isNotNull()).distinct().collect())
    grid = (
        v.groupBy("season", C("driverId").alias("driver_id"))
        .pivot("round", rounds)
        .agg(F.sum(_points0()))
    )
    total = v.groupBy(C("season").alias("_s"), C("driverId").alias("_d")).agg(F.sum(_points0()).alias("total_points"))
    out = grid.join(total, (grid["season"] == total["_s"]) & (grid["driver_id"] == total["_d"])).drop("_s", "_d")
    return out.select(
        "season", "driver_id", *[F.coalesce(C(f"`{r}`"), F.lit(0.0)).alias(f"round_{r}") for r in rounds], "total_points"
    )


def teammate_pairs(results: DataFrame, races: DataFrame) -> DataFrame:
    """Head-to-head finishing record of teammates (same race and constructor) per season.

    Results are first collapsed to (race, team, driver, finishing order) with a count,
    so the pair join only meets distinct drivers of one car team in one race.
    """
    v = valid_with_races(results, races)
    slots = v.groupBy("season", "raceId", "constructorId", "driverId", "positionOrder").agg(F.count("*").alias("n"))
    a, b = slots.alias("a"), slots.alias("b")
    pairs = a.join(
        b,
        (C("a.raceId") == C("b.raceId"))
        & (C("a.constructorId") == C("b.constructorId"))
        & (C("a.driverId") < C("b.driverId")),
    )
    weight = C("a.n") * C("b.n")
    return pairs.groupBy(
        C("a.season").alias("season"),
        C("a.constructorId").alias("constructor_id"),
        C("a.driverId").alias("driver_a"),
        C("b.driverId").alias("driver_b"),
    ).agg(
        F.sum(weight).alias("races_together"),
        F.sum(F.when(C("a.positionOrder") < C("b.positionOrder"), weight).otherwise(0)).alias("a_ahead"),
        F.sum(F.when(C("a.positionOrder") > C("b.positionOrder"), weight).otherwise(0)).alias("b_ahead"),
    )


# Jobs over a landing folder ------------------------------------------------------------


def points_as_known(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every driver's season points as they stood on each day, one row for each span of days without a change.

    A delivered version of a result is known from its delivery day until the next version's. Each
    version so adds its points on one day and takes them back on another; running sums of
    these changes over a driver's season give the totals of all days.
    """
    versions = results.where("file_date is not null").select("resultId", "raceId", "driverId", "points", "file_date").distinct()
    next_day = F.lead("file_date").over(Window.partitionBy("resultId").orderBy("file_date"))
    known = with_season(versions.withColumn("until", next_day), races).withColumn("points", _points0())
    change = lambda day, sign: F.struct(C(day).alias("valid_from"), (sign * C("points")).alias("change"))
    changes = known.select("season", C("driverId").alias("driver_id"), F.explode(F.array(change("file_date", 1), change("until", -1))).alias("c"))
    daily = changes.where("c.valid_from is not null").groupBy("season", "driver_id", "c.valid_from").agg(F.sum("c.change").alias("change"))
    driver = Window.partitionBy("season", "driver_id").orderBy("valid_from")
    spans = daily.withColumn("first", F.row_number().over(driver) == 1).withColumn("points", F.sum("change").over(driver))
    spans = spans.where(C("first") | (C("change") != 0))
    valid_to = F.date_sub(F.lead("valid_from").over(driver), 1)
    return spans.select("season", "driver_id", "valid_from", valid_to.alias("valid_to"), "points")


def season_points_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return points_as_known(f.results, f.races)


def race_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return race_winners_of(f.results, f.races)


def podium_finishes(spark: SparkSession, source_dir: str) -> DataFrame:
    return podium_finishes_of(Feeds(spark, source_dir).results)


def parse_race_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return race_durations(Feeds(spark, source_dir).results)


def latest_result_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return result_versions(Feeds(spark, source_dir).results)


def pole_to_win_rate_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return pole_to_win_rate(f.results, f.races)


def positions_gained(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return positions_gained_of(f.results, f.races)


def dnf_rate_by_constructor_season(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return dnf_rate(f.results, f.races)


def status_breakdown_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return status_breakdown(f.results, f.races)


def driver_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return driver_team_history_of(f.results, f.races)


def driver_nationality_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return nationality_wins(f.results, f.races, f.drivers)


def driver_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return driver_careers(f.results, f.races, f.drivers)


def constructor_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return constructor_careers(f.results, f.races, f.constructors)


def youngest_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return youngest_winners_of(f.results, f.races, f.drivers)


def rolling_form_last_five(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return rolling_form(f.results, f.races)


def first_win_per_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return first_wins(f.results, f.races)


def win_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return longest_win_streaks(f.results, f.races)


def points_progression_by_round(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return points_progression(f.results, f.races).drop("date")


def championship_leader_by_round(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return championship_leaders(f.results, f.races)


def championship_clinch_round(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return championship_clinches(f.results, f.races)


def season_points_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return season_points_grid_of(f.results, f.races)


def teammate_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return teammate_pairs(f.results, f.races)


def reliability_trend(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per team and season: entries, share classified, and its change from the team's previous season.

    The window spans one team's seasons after aggregation, a few dozen rows at most.
    """
    per = valid_with_races(results, races).groupBy(C("constructorId").alias("constructor_id"), "season").agg(
        F.count("*").alias("entries"), F.avg(C("position").isNotNull().cast("double")).alias("classified_share")
    )
    prev = F.lag("classified_share").over(Window.partitionBy("constructor_id").orderBy("season"))
    return per.select("constructor_id", "season", "entries", "classified_share", (C("classified_share") - prev).alias("change"))


def constructor_reliability_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return reliability_trend(f.results, f.races)


def points_cube(results: DataFrame, races: DataFrame, circuits: DataFrame, constructors: DataFrame) -> DataFrame:
    """Entries, wins, points and distinct drivers by season, circuit country and team nationality, with all subtotals.

    ``dimensions`` names the columns that a row is grouped by; the others are NULL, and so is an unknown value.
    Results are summed by driver first, so that only one row per driver and combination is dealt to the eight groupings.
    """
    country = circuits.select(C("circuitId"), F.lower(F.trim("country")).alias("circuit_country"))
    nationality = constructors.select(C("constructorId"), F.lower(F.trim("nationality")).alias("team_nationality"))
    v = valid_with_races(results, races, ("circuitId",)).join(country, "circuitId", "left").join(nationality, "constructorId", "left")
    dims = ["season", "circuit_country", "team_nationality"]
    per_driver = v.groupBy(*dims, "driverId").agg(
        F.count("*").alias("entries"), _count_if(C("position") == 1).alias("wins"), F.sum(_points0()).alias("points")
    )
    named = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in dims))
    return per_driver.cube(*dims).agg(
        named.alias("dimensions"),
        F.sum("entries").alias("entries"),
        F.sum("wins").alias("wins"),
        F.sum("points").alias("points"),
        F.count_distinct("driverId").alias("drivers"),
    ).select("dimensions", *dims, "entries", "wins", "points", "drivers")


def results_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return points_cube(f.results, f.races, f.circuits, f.constructors)
