"""Marts refreshed by season, column profiles and the split of qualifying pace, against direct calculations."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import numpy as np
from pyspark.sql import functions as F

from pitwall.plans import incremental, marts, quality
from pitwall.operators.versions import bag_changes
from pitwall.sources import Feeds, read_checked, schemas

from tests.oracle import FEEDS


def test_untouched_seasons_keep_their_files(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    now = {t: getattr(feeds, t) for t in marts.MART_INPUTS["race_results"]}
    path = tempfile.mkdtemp(prefix="pitwall-mart-") + "/race_results"
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}
    seasons_of = lambda paths: {int(p.split("race_year=")[1].split("/")[0]) for p in paths}

    early = now | {"results": now["results"].where("file_date <= '2015-06-30'")}
    assert incremental.refresh_touched_seasons(spark, early, path).count() > 3
    before = files()
    replaced = {r.season for r in incremental.refresh_touched_seasons(spark, now, path).collect()}
    after = files()
    kept = {p for p in after if before.get(p) == after[p]}
    assert kept and seasons_of(kept) == seasons_of(before) - replaced
    want = marts.race_results(spark, sf0001).drop("created_date")
    got = spark.read.schema(marts.race_results(spark, sf0001).schema).parquet(path).select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

    assert incremental.refresh_touched_seasons(spark, now, path).count() == 0
    assert files() == after
    # One row more in any season, also on a day that was loaded before, replaces that season alone.
    one = now["results"].join(now["races"].where(F.col("year") == min(seasons_of(kept))).select("raceId"), "raceId", "left_semi").limit(1)
    again = incremental.refresh_touched_seasons(spark, now | {"results": now["results"].unionByName(one)}, path)
    assert [r.season for r in again.collect()] == [min(seasons_of(kept))]


def test_column_profile_matches_each_column_alone(spark, sf0001, odd):
    for folder in (sf0001, odd):
        got = {(r.table_name, r.column_name): r for r in quality.raw_table_profile(spark, folder).collect()}
        con = duckdb.connect()
        for feed in FEEDS:
            table = f"read_parquet('{folder}/{feed}.parquet')"
            columns = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM {table}").fetchall()]
            for name in [c for c in columns if (feed, c) != ("drivers", "name")] + ["name.forename", "name.surname"] * (feed == "drivers"):
                want = con.execute(
                    f"SELECT count(*), count(*) - count(c), count(*) FILTER (c::VARCHAR = '\\N'), count(DISTINCT c), min(c), max(c) "
                    f"FROM (SELECT {name} AS c FROM {table})"
                ).fetchone()
                r = got.pop((feed, name))
                assert (r.row_count, r.null_count, r.marker_count, r.distinct_count) == want[:4], (feed, name)
                for text, value in zip((r.min_value, r.max_value), want[4:]):
                    assert text == str(value) or (value is None and text is None) or float(text) == value, (feed, name)
        assert not got


def test_profile_of_empty_and_odd_columns(spark):
    schema = "a string, s struct<b: double, c: int>, d date"
    assert {tuple(r)[1:] for r in quality.column_profile(spark.createDataFrame([], schema)).collect()} == {(0, 0, 0, 0, None, None)}
    rows = [("\\N", (float("inf"), None), None), ("", None, dt.date(1969, 1, 2)), ("é", (2.0, -1), dt.date(2020, 1, 1)), ("É", (-3.0, 5), None), ("é", None, None)]
    got = {r.column_name: tuple(r)[1:] for r in quality.column_profile(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "a": (5, 0, 1, 4, "", "é"),
        "s.b": (5, 2, 0, 3, "-3.0", "Infinity"),
        "s.c": (5, 3, 0, 2, "-1", "5"),
        "d": (5, 3, 0, 2, "1969-01-02", "2020-01-01"),
    }


def test_version_changes_turn_the_old_rows_into_the_new(spark):
    schema = "a string, b double"
    rows = [("x", 1.0), ("x", 1.0), ("x", None), (None, None), (None, None), ("é", 0.5)]
    old = spark.createDataFrame(rows, schema)
    new = spark.createDataFrame([*rows[1:], rows[5], ("X", 1.0), (None, 2.0)], schema).where("a is not null or b is not null")
    got = {tuple(r) for r in bag_changes(old, new).collect()}
    assert got == {("removed", 1, "x", 1.0), ("removed", 2, None, None), ("added", 1, "é", 0.5), ("added", 1, "X", 1.0), ("added", 1, None, 2.0)}
    assert bag_changes(old, old).isEmpty()


def test_lines_that_do_not_fit_are_kept_apart(spark, tmp_path):
    # Every line is made up for the test, most of them damaged on purpose.
    intact = ["1,2,3,4,1:20.000,80000", "1,2,3,4,,", ",,,,,", '1,2,3,4,"a,b",5', "1,2,3,4,\\N,5"]
    broken = ["1,2,3,4,x", "1,2,3,4,x,5,6", "1,2,3,4,x,5x", "1,2,3.5,4,x,5", "", "  ", "1,2,3,4,x,99999999999", " 1,2,3,4,x,5"]
    (tmp_path / "laps.csv").write_text("\n".join(intact + broken + broken[:1]) + "\n")
    checked = read_checked(spark, str(tmp_path / "laps.csv"), schemas.LAP_TIMES, "csv_noheader").collect()
    assert sorted(r.damaged for r in checked if r.damaged is not None) == sorted(broken + broken[:1])
    assert [r.row.time for r in checked if r.damaged is None] == ["1:20.000", None, None, "a,b", "\\N"]
    intact = ['{"qualifyId":1,"q1":"a"}', "{}", '{"position":null}', '{"other":[1]}']
    broken = ['{"qualifyId":1', '{"position":"1"}', "[1]", "5", '"x"', "null", "{} x", '{"position":1.5}']
    (tmp_path / "q.json").write_text("\n".join(intact + broken))
    checked = read_checked(spark, str(tmp_path / "q.json"), schemas.QUALIFYING, "json").collect()
    assert [r.damaged for r in checked if r.damaged is not None] == broken
