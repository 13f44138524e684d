"""Generic operators checked against brute force on small rows built here (including odd ones)."""

from __future__ import annotations

import itertools
import math
import tempfile

from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components
from pitwall.operators.neighbours import nearest_neighbours
from pitwall.operators.ranking import competition_rank
from pitwall.plans import laps as lap_jobs
from pitwall.plans import models
from pitwall.plans.documents import documents_of
from pitwall.session import cut_lineage
from pitwall.sources import Feeds


def test_competition_rank_matches_brute_force(spark):
    rows = [("a", 1, 10.0, 2), ("a", 2, 10.0, 2), ("a", 3, 10.0, 1), ("a", 4, None, 5), ("a", 5, 12.5, 0), ("b", 6, 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, id int, points double, wins int")
    got = {r["id"]: r["standing"] for r in competition_rank(df, ["g"], ["points", "wins"]).collect()}

    def key(p, w):
        return (-math.inf if p is None else p, w)

    want = {}
    for g, i, p, w in rows:
        want[i] = 1 + sum(1 for g2, _, p2, w2 in rows if g2 == g and key(p2, w2) > key(p, w))
    assert got == want


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_neighbours_match_brute_force(spark):
    pts = [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 1.0), (4, 89.9, 10.0), (5, -89.9, -170.0), (6, 10.0, 179.9),
           (7, 10.0, -179.9), (8, None, 5.0), (9, 45.0, 45.0)]
    df = spark.createDataFrame(pts, "id long, lat double, lng double")
    got = sorted((r["id"], r["rank"], r["neighbour_id"]) for r in nearest_neighbours(df, "id", "lat", "lng", 3, start_cell=0.001).collect())
    valid = [p for p in pts if p[1] is not None]
    want = []
    for a in valid:
        others = sorted((_haversine(a[1:], b[1:]), b[0]) for b in valid if b[0] != a[0])
        want += [(a[0], i + 1, o[1]) for i, o in enumerate(others[:3])]
    assert got == sorted(want)


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (11, 12), (12, 13), (13, 14), (20, 20)]
    nodes = [1, 2, 3, 10, 11, 12, 13, 14, 20, 30]
    e = spark.createDataFrame(edges, "src long, dst long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r["node"]: r["component"] for r in connected_components(n, e).collect()}
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {x: min(y for y in nodes if find(y) == find(x)) for x in nodes}
    assert got == want


def _lap_shuffles(df) -> int:
    """The most exchanges that lap rows, or what becomes of them, pass in the plan of ``df`` if no table is small."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    spark = df.sparkSession
    before = {key: spark.conf.get(key) for key in settings}

    def most(node) -> int:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if not children:
            return 0 if "lap#" in node.output().mkString(",") else -99
        return max(map(most, children)) + node.nodeName().startswith("Exchange")

    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return most(df.select("*")._jdf.queryExecution().executedPlan())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_slow_laps_are_found_after_one_shuffle(spark, sf0001):
    assert _lap_shuffles(lap_jobs.slow_laps(Feeds(spark, sf0001).lap_times)) == 1


def test_chances_by_stage_shuffle_laps_once_and_counts_once(spark, sf0001):
    f = Feeds(spark, sf0001)
    assert _lap_shuffles(lap_jobs.chances_by_stage(f.lap_times, f.results)) == 2


def test_race_documents_are_gathered_after_one_shuffle_of_laps(spark, sf0001):
    f = Feeds(spark, sf0001)
    feeds = {t: getattr(f, t) for t in ("races", "results", "drivers", "constructors", "circuits", "lap_times")}
    assert _lap_shuffles(documents_of(feeds)) == 1


def test_battles_shuffle_laps_by_car_and_then_by_race(spark, sf0001):
    assert _lap_shuffles(lap_jobs.battles(Feeds(spark, sf0001).lap_times)) == 2


def test_battles_of_level_repeated_and_unnamed_cars(spark):
    elapsed = {  # by car, after laps 1 to 8; the cars part on lap 5
        7: [1000, 2100, 3000, 4000, 5000, 9000, 10000, 11000],
        8: [1100, 2000, 3000, 4100, 7000, 8900, 10000, 11100],
        None: [1000, 2000, 3000, 14000, 15000, 16000, 17000, 18000],
    }
    rows = [
        (race, car, lap, 1, "", at - before, None)
        for race in (1, None)
        for car, times in elapsed.items()
        for lap, (before, at) in enumerate(zip([0, *times], times), 1)
    ]
    rows += rows[:3] + [(1, 9, 1, 1, "", 1000, None), (1, 9, 1, 2, "", 1000, None), (1, 10, 1, 1, "", None, None)]
    laps = spark.createDataFrame(rows, "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date date")
    got = {tuple(r) for r in lap_jobs.battles(laps).collect()}
    # With a car without a driver, both places of a pair name the other car.
    each = [(7, 7, 1, 3, 0, 0), (8, 8, 1, 3, 0, 0), (7, 8, 1, 4, 0, 2), (7, 8, 6, 8, 0, 1)]
    assert got == {(race, *battle) for race in (1, None) for battle in each}
    assert lap_jobs.battles(laps.limit(0)).count() == 0


def test_style_profiles_shuffle_laps_once_and_cars_once(spark, sf0001, monkeypatch):
    stored = []
    monkeypatch.setattr(models, "cut_lineage", lambda df: stored.append(df) or df)
    f = Feeds(spark, sf0001)
    models.style_clusters(f.drivers, f.results, f.lap_times)
    assert [_lap_shuffles(df) for df in stored] == [2]


def test_lap_sample_counts_and_membership(spark, sf0001):
    laps = Feeds(spark, sf0001).lap_times
    distinct = lap_jobs.distinct_laps(laps)
    sample = lap_jobs.sample_per_race(laps, k=7, seed=3)
    per_race = {r["raceId"]: r["count"] for r in distinct.groupBy("raceId").count().collect()}
    got = {r["raceId"]: r["count"] for r in sample.groupBy("raceId").count().collect()}
    assert got == {race: min(7, m) for race, m in per_race.items()}
    assert sample.exceptAll(distinct).count() == 0
    assert sample.distinct().count() == sample.count()
    again = lap_jobs.sample_per_race(laps, k=7, seed=3)
    assert again.exceptAll(sample).count() == 0
    other = lap_jobs.sample_per_race(laps, k=7, seed=4)
    assert other.exceptAll(sample).count() > 0


def test_approximate_distinct_and_quantiles_within_bounds(spark, sf001):
    f = Feeds(spark, sf001)
    est = {r["season"]: r["approx_drivers"] for r in lap_jobs.approx_drivers_per_season(f.lap_times, f.races).collect()}
    r = f.races.select(F.col("raceId").alias("_r"), F.col("year").alias("season"))
    exact = {
        row["season"]: row["c"]
        for row in f.lap_times.join(r, F.col("raceId") == F.col("_r")).groupBy("season").agg(F.count_distinct("driverId").alias("c")).collect()
    }
    for season, c in exact.items():
        assert abs(est[season] - c) <= (2 if c < 40 else 0.05 * c)
    q = lap_jobs.approx_circuit_quantiles(f.lap_times, f.races).collect()
    rc = f.races.select(F.col("raceId").alias("_r"), "circuitId")
    values = {}
    for row in f.lap_times.where(F.col("milliseconds").isNotNull()).join(rc, F.col("raceId") == F.col("_r")).select("circuitId", "milliseconds").collect():
        values.setdefault(row["circuitId"], []).append(row["milliseconds"])
    for row in q:
        vs = sorted(values[row["circuit_id"]])
        n = len(vs)
        assert row["laps"] == n
        for frac, v in ((0.5, row["p50_ms"]), (0.9, row["p90_ms"]), (0.99, row["p99_ms"])):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert any(abs(rk - frac * n) <= 0.01 * n + 1 for rk in range(lo + 1, hi + 1))


def test_teammate_pairs_are_only_distinct_drivers(spark, odd):
    from pitwall.plans.results import teammate_head_to_head

    pairs = teammate_head_to_head(spark, odd)
    assert pairs.where(F.col("driver_a") >= F.col("driver_b")).count() == 0
    assert pairs.where(F.col("a_ahead") + F.col("b_ahead") > F.col("races_together")).count() == 0
    assert list(itertools.islice(pairs.columns, 4)) == ["season", "constructor_id", "driver_a", "driver_b"]


def test_batches_survive_a_write_that_stopped(spark):
    from pitwall.operators.batches import read_batches, write_batches
    from pitwall.operators.versions import latest_versions

    target = tempfile.mkdtemp(prefix="pitwall-batches-") + "/store"
    batch = lambda n, *rows: spark.createDataFrame([(*r, n) for r in rows], "k long, v int, s string, n int")
    schema = batch(0).drop("n").schema
    assert read_batches(spark, target, schema).collect() == []
    write_batches(batch(1, (1, 1, "a"), (2, 1, "b"), (3, 1, "c")), target, "n")
    # A stopped write leaves part of batch 2 behind; its repetition replaces that part.
    write_batches(batch(2, (2, 5, "b2")), target, "n")
    write_batches(batch(2, (2, 5, "b2"), (4, 1, "d")), target, "n")
    latest = latest_versions(read_batches(spark, target, schema, ("n", "integer")), ["k"], "v")
    assert sorted(map(tuple, latest.collect())) == [(1, 1, "a", 1), (2, 5, "b2", 2), (3, 1, "c", 1), (4, 1, "d", 2)]
