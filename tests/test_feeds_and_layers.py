"""Landing formats, table writes and the layer lifecycle, on small rows built here."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from pitwall.layers import Layers
from pitwall.operators import storage
from pitwall.operators.tables import newest_version, partition_inventory, table_detail
from pitwall.plans import ingest, marts, refresh
from pitwall.plans.standings import standings_of_latest_season
from pitwall.sources import read_feed, register_external_table, schemas


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _landing(root):
    """A tiny landing folder in the project's native text formats, with odd rows."""
    # Every row here is made up for the test, including the deliberately malformed ones
    # (a line that is not JSON, a quoted number, text in a numeric column).
    _write(f"{root}/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           '1,north,North Ring,"Alba, Upper",Norland,10.5,-20.25,12,u\n'
           "2,south,South Park,São Brás,Sudia,-3.75,101.5,\\N,u\n")
    _write(f"{root}/races.csv", "raceId,year,round,circuitId,name,date,time,url\n"
           "10,2020,1,1,North GP,2020-03-01,\\N,u\n11,2021,1,1,North GP,2021-03-07,14:00:00,u\n"
           "12,2021,2,2,South GP,2021-04-04,06:10,u\n13,2022,1,99,Lost GP,2022-03-06,12:00:00,u\n")
    cons = [{"constructorId": 1, "constructorRef": "red", "name": "Red", "nationality": "Norlandic", "url": "u"},
            {"constructorId": 2, "constructorRef": "blue", "name": "Blue", "nationality": "Sudian ", "url": "u"}]
    _write(f"{root}/constructors.json", "\n".join(json.dumps(c) for c in cons) + "\n")
    drivers = [
        {"driverId": 1, "driverRef": "sol", "number": 7, "code": "SOL", "name": {"forename": "Ana", "surname": "Sol"}, "dob": "1995-02-03"},
        {"driverId": 2, "driverRef": "mar", "number": "x", "code": "\\N", "name": {"forename": "Ben", "surname": "Mar"}, "dob": "03/02/1990"},
        {"driverId": 3, "driverRef": "cy", "name": {"forename": "Cy"}},
    ]
    _write(f"{root}/drivers.json", "\n".join(json.dumps(d) for d in drivers) + "\nnot json\n")
    res = [
        {"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "position": 1, "positionOrder": 1, "points": 25},
        {"resultId": 2, "raceId": 11, "driverId": 1, "constructorId": 1, "position": 1, "positionOrder": 1, "points": 12.5},
        {"resultId": 3, "raceId": 11, "driverId": 2, "constructorId": 2, "position": "7", "positionOrder": 2, "points": 18},
        {"resultId": 4, "raceId": 12, "driverId": 3, "constructorId": 2, "position": 1, "positionOrder": 1, "points": 25},
        {"resultId": 5, "raceId": 13, "driverId": 2, "constructorId": 2, "position": 1, "positionOrder": 1, "points": 25},
    ]
    _write(f"{root}/results.json", "\n".join(json.dumps(r) for r in res) + "\n")
    _write(f"{root}/lap_times/a.csv", "11,1,1,1,1:41.000,101000\n11,1,2,1,1:40.500,100500\n")
    _write(f"{root}/lap_times/b.csv", "11,2,1,2,1:42.000,102000\n11,2,2,2,bad,oops\n")


def _scratch():
    return tempfile.mkdtemp(prefix="pitwall-case-")


def test_text_feeds_bind_declared_schemas(spark):
    root = _scratch()
    _landing(root)
    circuits = read_feed(spark, f"{root}/circuits.csv", schemas.CIRCUITS, "csv").orderBy("circuitId").collect()
    assert circuits[0]["location"] == "Alba, Upper" and circuits[1]["alt"] is None
    drivers = read_feed(spark, f"{root}/drivers.json", schemas.DRIVERS, "json").collect()
    assert len(drivers) == 4  # the line that is not JSON becomes an all-NULL row
    by_id = {r["driverId"]: r for r in drivers}
    assert by_id[2]["number"] is None and by_id[2]["code"] == "\\N"
    laps = read_feed(spark, f"{root}/lap_times", schemas.LAP_TIMES, "csv_noheader")
    assert laps.count() == 4
    assert laps.where(F.col("milliseconds").isNull()).count() == 1


def test_ingests_from_text_feeds_and_rerun_safely(spark):
    root = _scratch()
    _landing(root)
    layers = Layers.under(f"{root}/out", processed_db="t_proc", presentation_db="t_pres")
    specs = {"circuits": ("csv", "circuits.csv"), "races": ("csv", "races.csv"), "constructors": ("json", "constructors.json"),
             "drivers": ("json", "drivers.json"), "results": ("json", "results.json"), "lap_times": ("csv_noheader", "lap_times")}
    for _ in range(2):
        for table, (fmt, name) in specs.items():
            ingest.ingest(spark, ingest.SPECS[table], f"{root}/{name}", layers, fmt)
    races = {r["race_id"]: r for r in ingest.read_processed(spark, layers, "races").collect()}
    assert races[10]["race_timestamp"] is None and races[12]["race_timestamp"] is None
    assert races[11]["race_timestamp"].replace(tzinfo=None) == dt.datetime(2021, 3, 7, 14, 0)
    drivers = {r["driver_id"]: r for r in ingest.read_processed(spark, layers, "drivers").collect()}
    assert drivers[1]["name"] == "Ana Sol" and drivers[1]["dob"] == dt.date(1995, 2, 3)
    assert drivers[2]["dob"] is None and drivers[3]["name"] is None
    assert ingest.read_processed(spark, layers, "results").count() == 5
    assert ingest.read_processed(spark, layers, "lap_times").count() == 4
    marts.write_race_results(spark, layers, F.lit("2024-01-01 00:00:00"))
    mart = marts.read_race_results(spark, layers)
    # Race 13 is at an unknown circuit and drops out; the NULL-name driver still joins.
    assert mart.count() == 4
    top = standings_of_latest_season(spark.table(layers.presentation("race_results"))).collect()
    assert [(r["driver_name"], r["team"], r["Wins"], r["Points"]) for r in top] == [
        (None, "Blue", 1, 25.0), ("Ana Sol", "Red", 1, 12.5), ("Ben Mar", "Blue", 0, 18.0)
    ]
    marts.write_drivers_constructors_results(spark, layers)
    assert marts.read_drivers_constructors_results(spark, layers).count() == 5


def test_partitioned_overwrite_removes_old_seasons(spark):
    root = _scratch()
    layers = Layers.under(f"{root}/out", processed_db="t_part", presentation_db="t_part_pres")
    rows = [(1, 2020, 1, 1, "A", dt.date(2020, 1, 1), "10:00:00", "u"), (2, 2021, 1, 1, "B", dt.date(2021, 1, 1), "10:00:00", "u")]
    spark.createDataFrame(rows, schemas.RACES).write.parquet(f"{root}/landing1/races.parquet")
    spark.createDataFrame(rows[1:], schemas.RACES).write.parquet(f"{root}/landing2/races.parquet")
    ingest.ingest(spark, ingest.RACES, f"{root}/landing1/races.parquet", layers)
    ingest.ingest(spark, ingest.RACES, f"{root}/landing2/races.parquet", layers)
    inv = partition_inventory(spark, layers.processed("races")).collect()
    assert [(r["race_year"], r["row_count"]) for r in inv] == [(2021, 1)]
    detail = table_detail(spark, layers.processed("races")).first()
    assert detail["format"] == "parquet" and detail["partition_columns"] == ["race_year"] and detail["num_files"] >= 1


def test_external_raw_table_keeps_files_when_dropped(spark, sf0001):
    register_external_table(spark, "default.raw_circuits_case", schemas.CIRCUITS, f"{sf0001}/circuits.parquet")
    assert spark.table("default.raw_circuits_case").count() == 320
    spark.sql("DROP TABLE default.raw_circuits_case")
    assert storage.exists(spark, f"{sf0001}/circuits.parquet")


def test_resume_after_a_stop_matches_a_clean_run(spark, sf0001):
    root = _scratch()
    layers = Layers.under(f"{root}/lake", processed_db="t_res_p", presentation_db="t_res_q")
    clean = {r["table_name"]: r["row_count"] for r in refresh.resume_layer_refresh(spark, sf0001, layers).collect()}
    # Simulate a stop mid-write: one table loses its commit marker and gains a stray file,
    # and the catalog forgets every table.
    folder = newest_version(spark, layers.processed_path("results")).replace("file:", "")
    os.remove(folder + "/_SUCCESS")
    part = next(name for name in os.listdir(folder) if name.endswith(".parquet"))
    shutil.copy(os.path.join(folder, part), os.path.join(folder, "part-leftover-of-stopped-run.parquet"))
    for t in ("circuits", "races", "constructors", "drivers", "results", "lap_times"):
        spark.sql(f"DROP TABLE IF EXISTS {layers.processed(t)}")
    written = refresh.refresh(spark, sf0001, layers, resume=True)
    assert written == ["results"]
    again = {r["table_name"]: r["row_count"] for r in refresh.table_row_counts(spark, layers).collect()}
    assert again == clean
    assert refresh.refresh(spark, sf0001, layers, resume=True) == []


def test_refresh_reruns_over_forgotten_tables_without_doubling(spark, sf0001):
    root = _scratch()
    layers = Layers.under(f"{root}/lake", processed_db="t_rr_p", presentation_db="t_rr_q")
    first = refresh.refresh_all_layers(spark, sf0001, layers).collect()
    counts = {r["table_name"]: r["row_count"] for r in refresh.table_row_counts(spark, layers).collect()}
    # A new session's in-memory catalog knows none of the tables, but their folders remain.
    for t in ("circuits", "races", "constructors", "drivers", "results", "lap_times"):
        spark.sql(f"DROP TABLE IF EXISTS {layers.processed(t)}")
    for t in ("race_results", "drivers_constructors_results"):
        spark.sql(f"DROP TABLE IF EXISTS {layers.presentation(t)}")
    second = refresh.refresh_all_layers(spark, sf0001, layers).collect()
    assert second == first
    again = {r["table_name"]: r["row_count"] for r in refresh.table_row_counts(spark, layers).collect()}
    assert again == counts


def test_export_replaces_every_earlier_season_folder(spark, sf0001):
    folder = _scratch() + "/export"
    mart = marts.race_results(spark, sf0001)
    full = {r["race_year"]: r["row_count"] for r in refresh.export_by_season(spark, mart, folder).collect()}
    assert sum(full.values()) == mart.count() and len(full) > 1
    latest = max(full)
    only_latest = refresh.export_by_season(spark, mart.where(F.col("race_year") == latest), folder).collect()
    assert [(r["race_year"], r["row_count"]) for r in only_latest] == [(latest, full[latest])]


def test_one_session_serving_two_landing_folders_reads_the_right_tables(spark, sf0001, sf001):
    from pitwall.plans import standings

    first = standings.latest_season_standings(spark, sf0001).collect()
    second = standings.latest_season_standings(spark, sf001).collect()
    assert standings.latest_season_standings(spark, sf0001).collect() == first
    assert standings.latest_season_standings(spark, sf001).collect() == second
    assert first != second


def test_jobs_side_by_side_keep_their_rows(spark, sf0001):
    from concurrent.futures import ThreadPoolExecutor

    from pitwall.plans import standings

    jobs = [
        marts.race_results, marts.drivers_constructors_results, standings.latest_season_standings, standings.season_standings_all_years,
        refresh.resume_layer_refresh, refresh.export_race_results_by_season, refresh.refresh_all_layers, ingest.ingest_drivers, ingest.ingest_races,
    ]
    alone = [job(spark, sf0001).count() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        together = list(pool.map(lambda job: job(spark, sf0001).count(), jobs))
    assert together == alone


def test_refresh_over_mixed_text_feeds(spark):
    root = _scratch()
    _landing(root)
    layers = Layers.under(f"{root}/out", raw_db="t_mix_r", processed_db="t_mix_p", presentation_db="t_mix_q")
    formats = dict.fromkeys(("circuits", "races"), "csv") | dict.fromkeys(("constructors", "drivers", "results"), "json")
    counts = formats | {"lap_times": "csv_noheader"}
    with open(f"{root}/qualifying.json", "w") as f:  # one pretty-printed array
        f.write('[\n  {\n    "qualifyId": 1,\n    "raceId": 10\n  },\n  {\n    "qualifyId": 2,\n    "raceId": 10\n  }\n]')
    written = refresh.refresh(spark, root, layers, formats=counts)
    assert len(written) == 8 and marts.read_race_results(spark, layers).count() == 4
    qualifying = ingest.ingest_from_landing(spark, "qualifying", root, layers, "json", multiLine=True)
    assert [r["qualify_id"] for r in qualifying.orderBy("qualify_id").collect()] == [1, 2]


def test_deliveries_that_change_after_they_were_applied(spark, sf0001):
    from pitwall.plans import incremental
    from pitwall.sources import Feeds

    feeds, root = Feeds(spark, sf0001), _scratch()
    laps = feeds.lap_times
    early = laps.where(F.pmod(F.xxhash64(*laps.columns), F.lit(2)) == 0)
    incremental.append_lap_deliveries(spark, early, f"{root}/laps", f"{root}/laps_noted")
    full = incremental.append_lap_deliveries(spark, laps, f"{root}/laps", f"{root}/laps_noted")
    assert full.count() == laps.distinct().count()
    results = feeds.results
    changed = results.withColumn("points", F.col("points") + 1)
    incremental.upsert_results(spark, results.where("resultId % 2 = 0"), f"{root}/results", f"{root}/results_noted")
    incremental.upsert_results(spark, results, f"{root}/results", f"{root}/results_noted")
    last = incremental.upsert_results(spark, changed, f"{root}/results", f"{root}/results_noted")
    clean = incremental.upsert_results(spark, changed, f"{root}/clean", f"{root}/clean_noted")
    assert last.count() == results.select("resultId").distinct().count()
    assert last.exceptAll(clean).isEmpty() and clean.exceptAll(last).isEmpty()


def test_deliveries_are_stored_in_few_files(spark, monkeypatch):
    from pitwall.plans import incremental

    days = {dt.date(2024, 3, 1): 900, dt.date(2024, 3, 2): 40, dt.date(2024, 3, 3): 40}
    rows = [(n % 7 or None, n, n, 1, None, n, day) for day, count in days.items() for n in range(count)]
    laps = spark.createDataFrame(rows + rows[:500], schemas.LAP_TIMES_DELIVERED).repartition(8)
    monkeypatch.setattr(incremental, "VALUES_PER_TASK", 7 * 400)
    target = f"{_scratch()}/laps"
    # Spark now splits what it gathers into pieces of this size, where it may.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        stored = incremental.append_lap_deliveries(spark, laps, target, f"{target}_noted")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert sorted(stored.collect(), key=str) == sorted(laps.distinct().collect(), key=str)
    files = [len(glob.glob(f"{target}/delivery={day}/*.parquet")) for day in days]
    assert 1 < files[0] <= 4 and files[1:] == [1, 1]


def test_marts_follow_inputs_that_go_back_to_an_earlier_state(spark, sf0001, monkeypatch):
    from pitwall.plans import standings

    root = _scratch()
    landings = {}
    for name, wanted in (("a", "year < 2010"), ("b", "year >= 2010")):
        landings[name] = f"{root}/{name}"
        shutil.copytree(sf0001, landings[name])
        os.chmod(landings[name], 0o755)
        spark.read.parquet(f"{sf0001}/races.parquet").where(wanted).write.parquet(f"{landings[name]}/chosen.parquet")
    # Two states of one landing folder, by turns; each is known by its files.
    path = {"now": "a"}
    real = refresh.feed_path
    moved = lambda folder, feed, fmt="parquet": real(landings[path["now"]], "chosen" if feed == "races" else feed, fmt)
    monkeypatch.setattr(refresh, "feed_path", moved)
    monkeypatch.setattr(ingest, "feed_path", moved)
    seen = []
    for state in ("a", "b", "a"):
        path["now"] = state
        flagship = standings.latest_season_standings(spark, root)
        season = marts.race_results(spark, root).agg(F.max("race_year")).first()[0]
        layers = Layers.for_input(spark, root)
        assert spark.table(layers.presentation("race_results")).agg(F.max("race_year")).first()[0] == season
        seen.append((season, sorted(map(str, flagship.collect()))))
    assert seen[0][0] < 2010 and seen[0] == seen[2] != seen[1]
