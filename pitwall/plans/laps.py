"""Analytics over lap times, the largest feed.

Lap rows are keyed by (race, driver, lap), but the placeholder driver for
unidentified cars holds many rows per race and lap. Questions about distinct laps
move the rows once, race by race: a race is bounded by the sport, and its repeats,
medians and windows need no further exchange. Other questions reduce the rows by
partial aggregates first: extremes are hash aggregates joined back, and pair
questions collapse rows to distinct values with counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import lap_time_ms
from pitwall.layers import Layers
from pitwall.operators.tables import create_namespace, write_table
from pitwall.operators.versions import valid_results
from pitwall.sources import Feeds

C = F.col
LAP_COLUMNS = ["raceId", "driverId", "lap", "position", "time", "milliseconds", "file_date"]


def distinct_laps(laps: DataFrame) -> DataFrame:
    """Lap rows with exact repeats removed (all columns compared, NULL equal to NULL).

    Rows are partitioned by race, which later groups and windows within a race make use of.
    """
    return laps.select(*LAP_COLUMNS).repartition("raceId").dropDuplicates()


def timed(laps: DataFrame) -> DataFrame:
    return laps.where(C("milliseconds").isNotNull())


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Quickest recorded lap of every race; ties give several rows."""
    t = timed(laps.select("raceId", "driverId", "lap", "milliseconds"))
    best = t.groupBy(C("raceId").alias("_race")).agg(F.min("milliseconds").alias("best_ms"))
    hit = t.join(best, (t["raceId"] == best["_race"]) & (t["milliseconds"] == best["best_ms"]))
    return hit.select(C("raceId").alias("race_id"), C("driverId").alias("driver_id"), "lap", "best_ms").distinct()


def circuit_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest lap ever recorded at each circuit, with its race, season, driver and lap."""
    r = races.select(C("raceId").alias("_race"), "circuitId", C("year").alias("season"))
    t = timed(laps.select("raceId", "driverId", "lap", "milliseconds"))
    t = t.join(r, t["raceId"] == r["_race"])
    best = t.groupBy(C("circuitId").alias("_circuit")).agg(F.min("milliseconds").alias("record_ms"))
    hit = t.join(best, (t["circuitId"] == best["_circuit"]) & (t["milliseconds"] == best["record_ms"]))
    return hit.select(
        C("circuitId").alias("circuit_id"),
        C("raceId").alias("race_id"),
        "season",
        C("driverId").alias("driver_id"),
        "lap",
        "record_ms",
    ).distinct()


def entry_stats(laps: DataFrame) -> DataFrame:
    """Per car and race: distinct laps, timed laps, and min, mean and sample deviation of lap times."""
    d = distinct_laps(laps)
    return d.groupBy(C("raceId").alias("race_id"), C("driverId").alias("driver_id")).agg(
        F.count("*").alias("laps_recorded"),
        F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("min_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
    )


def race_medians(laps: DataFrame) -> DataFrame:
    """Exact median lap time of every race (mean of the two middle values for even counts)."""
    d = timed(distinct_laps(laps))
    return d.groupBy(C("raceId").alias("race_id")).agg(
        F.count("*").alias("timed_laps"), F.median("milliseconds").cast("double").alias("median_ms")
    )


def laps_led_of(laps: DataFrame, races: DataFrame) -> DataFrame:
    led = distinct_laps(laps).where(C("position") == 1)
    per_race = led.groupBy("raceId", "driverId").agg(F.count("*").alias("laps_led"))
    r = races.select(C("raceId").alias("_race"), C("year").alias("season"))
    j = per_race.join(r, per_race["raceId"] == r["_race"], "left")
    # Summed apart and joined back: the placeholder driver's season would fill one window.
    totals = j.groupBy(C("driverId").alias("_driver"), C("season").alias("_season")).agg(F.sum("laps_led").alias("season_total"))
    season_total = C("season_total")
    return j.join(totals, (C("driverId") == C("_driver")) & (C("season") == C("_season")), "left").select(
        C("raceId").alias("race_id"),
        C("driverId").alias("driver_id"),
        "season",
        "laps_led",
        season_total.cast("bigint").alias("season_laps_led"),
    )


def _per_car(laps: DataFrame) -> DataFrame:
    """Distinct lap rows hash-partitioned by car and race.

    The de-duplication, the per-lap and per-car windows and the lap-to-lap pairing
    below all cluster on (raceId, driverId) or finer, so this one exchange serves them
    all instead of one shuffle each.
    """
    return laps.select(*LAP_COLUMNS).repartition("raceId", "driverId").dropDuplicates()


def lap_transitions(laps: DataFrame) -> DataFrame:
    """Per car and race: lap-to-next-lap row pairs and how many changed, gained or lost places.

    Each lap is collapsed to its distinct positions with their multiplicities (several
    only for cars sharing the placeholder id); consecutive laps are paired through a
    ``lag`` over the car's laps, and the pair counts between two small position lists
    are computed with array functions, so no self-join is needed. Cars without any
    consecutive pair are absent.
    """
    d = _per_car(laps)
    slots = d.groupBy("raceId", "driverId", "lap", "position").agg(F.count("*").alias("n"))
    per_lap = slots.groupBy("raceId", "driverId", "lap").agg(
        F.collect_list(F.struct("position", "n")).alias("here")
    )
    car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev = per_lap.select(
        "raceId", "driverId", "lap", "here",
        F.lag("here").over(car).alias("before"), F.lag("lap").over(car).alias("before_lap"),
    ).where(C("before_lap") == C("lap") - 1)

    def pairs(cond) -> Column:
        return F.aggregate(
            "here",
            F.lit(0).cast("bigint"),
            lambda acc, h: acc
            + h["n"] * F.aggregate(F.filter("before", lambda b: cond(b, h)), F.lit(0).cast("bigint"), lambda a2, b: a2 + b["n"]),
        )

    return prev.groupBy(C("raceId").alias("race_id"), C("driverId").alias("driver_id")).agg(
        F.sum(pairs(lambda b, h: F.lit(True))).alias("pairs"),
        F.sum(pairs(lambda b, h: b["position"] != h["position"])).alias("changes"),
        F.sum(pairs(lambda b, h: h["position"] < b["position"])).alias("gained"),
        F.sum(pairs(lambda b, h: h["position"] > b["position"])).alias("lost"),
    )


def position_changes(laps: DataFrame) -> DataFrame:
    """Running-position changes from each lap to the next, per car and race (zeros when none)."""
    counted = lap_transitions(laps)
    # Same plan as inside lap_transitions, so Spark reuses its exchange; no new shuffle.
    cars = _per_car(laps).select(C("raceId").alias("race_id"), C("driverId").alias("driver_id")).distinct()
    out = cars.join(counted, ["race_id", "driver_id"], "left")
    return out.select(
        "race_id",
        "driver_id",
        *[F.coalesce(C(c), F.lit(0)).cast("bigint").alias(c) for c in ("changes", "gained", "lost")],
    )


def overtaking_index(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit: races with timing, lap-to-lap transitions and the share that changed position."""
    t = lap_transitions(laps)
    r = races.select(C("raceId").alias("_race"), C("circuitId").alias("circuit_id"))
    j = t.join(r, t["race_id"] == r["_race"])
    return j.groupBy("circuit_id").agg(
        F.count_distinct("race_id").alias("races"),
        F.sum("pairs").alias("transitions"),
        F.sum("changes").alias("position_changes"),
    ).withColumn("overtaking_index", C("position_changes") / C("transitions"))


def _identified(laps: DataFrame) -> DataFrame:
    """Distinct rows of cars that have one row for each lap; several cars may share the placeholder's id."""
    d = _per_car(laps)
    rows_on_lap = F.count("*").over(Window.partitionBy("raceId", "driverId", "lap"))
    marked = d.withColumn("_rows_on_lap", rows_on_lap).withColumn(
        "_worst", F.max("_rows_on_lap").over(Window.partitionBy("raceId", "driverId"))
    )
    return marked.where(C("_worst") == 1).drop("_rows_on_lap", "_worst")


def elapsed_times(laps: DataFrame) -> DataFrame:
    """(raceId, driverId, lap, elapsed_ms): race time of every car after each lap.

    Cars with two different rows for one lap cannot be timed and are left out. The
    elapsed time at lap n is defined only when laps 1..n all carry a time.
    """
    w = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    timed_so_far = F.count(F.when((C("lap") >= 1) & C("milliseconds").isNotNull(), 1)).over(w)
    run = _identified(laps).select(
        "raceId", "driverId", "lap", F.sum(C("milliseconds").cast("bigint")).over(w).alias("elapsed_ms"), timed_so_far.alias("_timed")
    )
    return run.where((C("lap") >= 1) & (C("_timed") == C("lap"))).drop("_timed")


def gaps_to_leader(laps: DataFrame) -> DataFrame:
    """Elapsed race time per car and lap, and the gap to the quickest car on that lap."""
    run = elapsed_times(laps)
    # The lap window holds the cars of one race on one lap.
    leader = F.min("elapsed_ms").over(Window.partitionBy("raceId", "lap"))
    return run.select(
        C("raceId").alias("race_id"),
        "lap",
        C("driverId").alias("driver_id"),
        "elapsed_ms",
        (C("elapsed_ms") - leader).alias("gap_ms"),
    )


def battles(laps: DataFrame, gap_ms: int = 1000, min_laps: int = 3) -> DataFrame:
    """Pairs of cars that stayed within ``gap_ms`` of each other for at least ``min_laps`` laps in a row.

    On each lap a car meets only those that follow it within the gap, found by a range
    frame over elapsed time, so distant cars never form a pair. Laps on which a pair was
    close are then cut into runs; ``lead_changes`` compares who was ahead on successive laps of
    a run, laps with both level left out.

    Elapsed times exist only for cars that can be told apart, a few dozen in a race. They are brought
    together by race once, and both the laps and the pairs found on them stay there.
    """
    times = elapsed_times(laps).repartition("raceId")
    me = F.struct(C("elapsed_ms").alias("at"), C("driverId").alias("driver"))
    behind = Window.partitionBy("raceId", "lap").orderBy("elapsed_ms").rangeBetween(0, gap_ms)
    met = times.withColumn("me", me).withColumn("near", F.collect_list("me").over(behind))
    # Cars that are level see each other; the order of the structs leaves one of the two.
    pairs = met.select("raceId", "lap", "me", F.explode(F.filter("near", lambda other: other > C("me"))).alias("other"))
    close = pairs.select(
        "raceId",
        "lap",
        F.least("me.driver", "other.driver").alias("driver_a"),
        F.greatest("me.driver", "other.driver").alias("driver_b"),
        (C("other.at") - C("me.at")).alias("apart"),
        F.when(C("other.at") > C("me.at"), C("me.driver")).alias("ahead"),
    )
    pair = Window.partitionBy("raceId", "driver_a", "driver_b").orderBy("lap")
    run = close.withColumn("run", C("lap") - F.row_number().over(pair))
    led = F.when(C("ahead").isNotNull(), F.struct("run", "ahead"))
    before = F.last(led, ignorenulls=True).over(pair.rowsBetween(Window.unboundedPreceding, -1))
    return (
        run.withColumn("before", before)
        .withColumn("changed", (C("before.run") == C("run")) & (C("before.ahead") != C("ahead")))
        .groupBy(C("raceId").alias("race_id"), "driver_a", "driver_b", "run")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.min("apart").alias("closest_ms"),
            F.count(F.when(C("changed"), 1)).alias("lead_changes"),
        )
        .where(C("last_lap") - C("first_lap") + 1 >= min_laps)
        .drop("run")
    )


def stint_trends(laps: DataFrame, threshold_ms: int = 15000) -> DataFrame:
    """Least-squares slope of lap time against lap number in each stint of every car's race.

    Breaks between stints are the standing lap and timed laps at least ``threshold_ms`` over the car's
    median lap. Missing and untimed laps end no stint. Cars with two different rows for one lap are left out.
    """
    car = Window.partitionBy("raceId", "driverId")
    t = timed(_identified(laps)).withColumn("median_ms", F.median("milliseconds").over(car))
    slow = (C("lap") < 2) | (C("milliseconds") >= C("median_ms") + threshold_ms)
    breaks = F.count(F.when(slow, 1)).over(car.orderBy("lap").rowsBetween(Window.unboundedPreceding, 0))
    stints = t.withColumn("breaks", breaks).where(~slow)
    found = stints.groupBy(C("raceId").alias("race_id"), C("driverId").alias("driver_id"), "breaks").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.when(F.count("*") > 1, F.regr_slope("milliseconds", "lap")).alias("slope_ms_per_lap"),
    )
    order = Window.partitionBy("race_id", "driver_id").orderBy("breaks")
    return found.select("race_id", "driver_id", F.row_number().over(order).alias("stint"), "first_lap", "last_lap", "laps", "slope_ms_per_lap")


def lap_sequence_gaps_of(laps: DataFrame) -> DataFrame:
    """Lap numbers missing between lap 1 and each car's last recorded lap.

    Only the holes are expanded: each recorded lap reports the missing run between
    it and the previous recorded lap (or lap 1).
    """
    d = laps.select("raceId", "driverId", "lap").where(C("lap").isNotNull()).distinct()
    prev = F.lag("lap").over(Window.partitionBy("raceId", "driverId").orderBy("lap"))
    holes = d.select("raceId", "driverId", "lap", F.coalesce(prev, F.lit(0)).alias("_prev")).where(
        (C("lap") >= 1) & (C("lap") - C("_prev") > 1)
    )
    missing = holes.select(
        C("raceId").alias("race_id"),
        C("driverId").alias("driver_id"),
        F.explode(F.sequence(F.greatest(C("_prev") + 1, F.lit(1)), C("lap") - 1)).alias("missing_lap"),
    )
    return missing


def slow_laps(laps: DataFrame, threshold_ms: int = 15000) -> DataFrame:
    """Laps after the first that are at least ``threshold_ms`` slower than the car's median lap."""
    d = timed(distinct_laps(laps)).where(C("raceId").isNotNull() & C("driverId").isNotNull())
    median = F.median("milliseconds").over(Window.partitionBy("raceId", "driverId"))
    flagged = d.withColumn("median_ms", median.cast("double")).where((C("lap") > 1) & (C("milliseconds") >= C("median_ms") + F.lit(threshold_ms)))
    return flagged.select(
        C("raceId").alias("race_id"),
        C("driverId").alias("driver_id"),
        "lap",
        "milliseconds",
        "median_ms",
        (C("milliseconds") - C("median_ms")).alias("excess_ms"),
    )


def pace_index(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Mean over a season's races of (car's median lap / race's median lap) per driver id."""
    r = races.select(C("raceId").alias("_race"), C("year").alias("season"))
    d = timed(distinct_laps(laps))
    d = d.join(r, d["raceId"] == r["_race"])
    car = d.groupBy("season", "raceId", "driverId").agg(F.median("milliseconds").cast("double").alias("car_median"))
    race = d.groupBy(C("raceId").alias("_r")).agg(F.median("milliseconds").cast("double").alias("race_median"))
    ratio = car.join(race, car["raceId"] == race["_r"]).select(
        "season", "driverId", (C("car_median") / C("race_median")).alias("ratio")
    )
    return ratio.groupBy("season", C("driverId").alias("driver_id")).agg(
        F.count("*").alias("races"), F.avg("ratio").alias("pace_index")
    )


def lap_count_mismatches(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Valid results whose completed laps differ from the lap numbers timing recorded."""
    v = valid_results(results.select("resultId", "raceId", "driverId", "laps", "file_date"))
    lap_keys = laps.select("raceId", "driverId", "lap").where(C("lap").isNotNull()).distinct()
    per_car = lap_keys.groupBy(C("raceId").alias("_race"), C("driverId").alias("_driver")).agg(
        F.count("*").alias("timed_laps")
    )
    timed_races = laps.select(C("raceId").alias("_timed_race")).distinct()
    checked = v.join(timed_races, v["raceId"] == timed_races["_timed_race"], "left_semi")
    j = checked.join(per_car, (checked["raceId"] == per_car["_race"]) & (checked["driverId"] == per_car["_driver"]), "left")
    t = F.coalesce(C("timed_laps"), F.lit(0)).cast("bigint")
    return j.where(C("laps").isNull() | (C("laps") != t)).select(
        C("resultId").alias("result_id"),
        C("raceId").alias("race_id"),
        C("driverId").alias("driver_id"),
        C("laps").alias("result_laps"),
        t.alias("timed_laps"),
    )


def fastest_lap_mismatches(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Valid results whose reported fastest lap differs from the quickest lap timing recorded."""
    v = valid_results(results.select("resultId", "raceId", "driverId", "fastestLapTime", "file_date"))
    reported = v.select("resultId", "raceId", "driverId", lap_time_ms("fastestLapTime").alias("reported_ms")).where(
        C("reported_ms").isNotNull()
    )
    best = timed(laps).groupBy(C("raceId").alias("_race"), C("driverId").alias("_driver")).agg(
        F.min("milliseconds").alias("timed_ms")
    )
    j = reported.join(best, (reported["raceId"] == best["_race"]) & (reported["driverId"] == best["_driver"]))
    return j.where(C("reported_ms") != C("timed_ms")).select(
        C("resultId").alias("result_id"),
        C("raceId").alias("race_id"),
        C("driverId").alias("driver_id"),
        "reported_ms",
        "timed_ms",
        (C("reported_ms") - C("timed_ms")).alias("difference_ms"),
    )


def approx_drivers_per_season(laps: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lap rows and a HyperLogLog++ estimate of distinct cars per season (one pass, mergeable)."""
    r = races.select(C("raceId").alias("_race"), C("year").alias("season"))
    j = laps.select("raceId", "driverId").join(r, C("raceId") == C("_race"))
    return j.groupBy("season").agg(
        F.count("*").alias("timed_rows"), F.approx_count_distinct("driverId", rsd).cast("bigint").alias("approx_drivers")
    )


def approx_circuit_quantiles(laps: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile lap time per circuit from mergeable quantile sketches."""
    r = races.select(C("raceId").alias("_race"), "circuitId")
    t = timed(laps.select("raceId", "milliseconds"))
    j = t.join(r, t["raceId"] == r["_race"])
    q = j.groupBy(C("circuitId").alias("circuit_id")).agg(
        F.count("*").alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "circuit_id",
        "laps",
        C("q")[0].cast("int").alias("p50_ms"),
        C("q")[1].cast("int").alias("p90_ms"),
        C("q")[2].cast("int").alias("p99_ms"),
    )


def sample_per_race(laps: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of min(k, m) distinct rows from every race.

    Each distinct row gets a seeded hash as its random key and the k smallest keys of
    a race are kept. The ``row_number() <= k`` filter lets Spark keep only k rows per
    race in every map task before the shuffle, so a long race never travels whole.
    """
    d = distinct_laps(laps)
    key = F.xxhash64(F.lit(seed), *[C(c) for c in LAP_COLUMNS])
    w = Window.partitionBy("raceId").orderBy(key, *[C(c).asc_nulls_first() for c in LAP_COLUMNS])
    return d.withColumn("_pick", F.row_number().over(w)).where(C("_pick") <= k).drop("_pick")


# Jobs over a landing folder ------------------------------------------------------------


def fastest_lap_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    return fastest_laps(Feeds(spark, source_dir).lap_times)


def circuit_lap_records(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return circuit_records(f.lap_times, f.races)


def lap_time_stats_per_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    return entry_stats(Feeds(spark, source_dir).lap_times)


def median_lap_time_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    return race_medians(Feeds(spark, source_dir).lap_times)


def laps_led(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return laps_led_of(f.lap_times, f.races)


def position_changes_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    return position_changes(Feeds(spark, source_dir).lap_times)


def circuit_overtaking_index(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return overtaking_index(f.lap_times, f.races)


def gap_to_leader_by_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    return gaps_to_leader(Feeds(spark, source_dir).lap_times)


def on_track_battles(spark: SparkSession, source_dir: str, gap_ms: int = 1000, min_laps: int = 3) -> DataFrame:
    return battles(Feeds(spark, source_dir).lap_times, gap_ms, min_laps)


def stint_pace_trend(spark: SparkSession, source_dir: str, threshold_ms: int = 15000) -> DataFrame:
    return stint_trends(Feeds(spark, source_dir).lap_times, threshold_ms)


def lap_sequence_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return lap_sequence_gaps_of(Feeds(spark, source_dir).lap_times)


def slow_lap_detection(spark: SparkSession, source_dir: str, threshold_ms: int = 15000) -> DataFrame:
    return slow_laps(Feeds(spark, source_dir).lap_times, threshold_ms)


def pace_index_per_driver_season(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return pace_index(f.lap_times, f.races)


def lap_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return lap_count_mismatches(f.results, f.lap_times)


def fastest_lap_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return fastest_lap_mismatches(f.results, f.lap_times)


def approx_distinct_drivers_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return approx_drivers_per_season(f.lap_times, f.races)


def approx_lap_time_quantiles_per_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return approx_circuit_quantiles(f.lap_times, f.races)


def lap_sample_per_race(spark: SparkSession, source_dir: str, k: int = 50, seed: int = 7) -> DataFrame:
    return sample_per_race(Feeds(spark, source_dir).lap_times, k, seed)


def dedupe_lap_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lap times without exact repeats to the processed layer and read them back."""
    layers = Layers.for_input(spark, source_dir)
    create_namespace(spark, layers.processed_db, layers.processed_root)
    table = layers.processed("lap_times_deduplicated")
    rows = distinct_laps(Feeds(spark, source_dir).lap_times).select(*LAP_COLUMNS)
    return write_table(rows, table, layers.processed_path("lap_times_deduplicated"))


def chances_by_stage(laps: DataFrame, results: DataFrame) -> DataFrame:
    """How often cars won or reached the podium from each running position in each tenth of a race.

    Each race's laps meet one map of its drivers' finishing places, so they stay where ``distinct_laps`` put them.
    """
    cars = valid_results(results).where(C("driverId").isNotNull()).groupBy("raceId", "driverId").agg(F.min("position").alias("finish"))
    finishes = cars.groupBy("raceId").agg(F.map_from_entries(F.collect_list(F.struct("driverId", "finish"))).alias("finishes"))
    counted = distinct_laps(laps).where(C("lap") >= 1).join(finishes, "raceId")
    counted = counted.where(F.map_contains_key("finishes", C("driverId"))).withColumn("finish", F.element_at("finishes", C("driverId")))
    per_lap = counted.groupBy("raceId", "lap", C("position").alias("running_position")).agg(
        F.count("*").alias("n"), F.count(F.when(C("finish") == 1, 1)).alias("wins"), F.count(F.when(C("finish") <= 3, 1)).alias("podiums")
    )
    per_lap = per_lap.withColumn("length", F.max("lap").over(Window.partitionBy("raceId")))
    stage = F.ceil(10 * C("lap") / C("length")).cast("int").alias("stage")
    found = per_lap.groupBy(stage, "running_position")
    return found.agg(
        F.sum("n").alias("car_laps"), (F.sum("wins") / F.sum("n")).alias("win_chance"), (F.sum("podiums") / F.sum("n")).alias("podium_chance")
    )


def win_chance_by_race_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return chances_by_stage(f.lap_times, f.results)
