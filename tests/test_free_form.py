"""Jobs without reference SQL, checked against brute force in pandas, round trips or properties."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pitwall.layers import Layers
from pitwall.operators.tables import partition_inventory, table_detail
from pitwall.plans import ingest, marts, models, refresh, results
from pitwall.sources import Feeds, schemas
from pitwall.streaming import jobs as streams

from tests.oracle import assert_same_rows


def _pandas(source_dir: str, feed: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(source_dir, f"{feed}.parquet"))


def _valid_results(source_dir: str) -> pd.DataFrame:
    res = _pandas(source_dir, "results").sort_values("file_date", ascending=False)
    valid = res.drop_duplicates("resultId", keep="first")
    races = _pandas(source_dir, "races")[["raceId", "year", "date", "round"]]
    return valid.merge(races, on="raceId", how="inner")


def test_marts_match_sql_apart_from_build_time(spark, sf0001):
    layers = Layers.under(tempfile.mkdtemp(prefix="pitwall-marts-") + "/lake", processed_db="t_m_p", presentation_db="t_m_q")
    refresh.refresh(spark, sf0001, layers)
    rr = marts.read_race_results(spark, layers)
    assert rr.select(F.count_distinct("created_date")).first()[0] == 1
    assert_same_rows(
        rr.drop("created_date"),
        sf0001,
        """
        SELECT x.raceId AS race_id, r.year AS race_year, r.name AS race_name,
               CASE WHEN regexp_full_match(r.time, '\\d{2}:\\d{2}:\\d{2}')
                    THEN try_strptime(CAST(r.date AS VARCHAR) || ' ' || r.time, '%Y-%m-%d %H:%M:%S') END AS race_date,
               c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
               d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
               x.fastestLap AS fastest_lap, x.time AS race_time, x.points, x.position
        FROM results x JOIN races r ON x.raceId = r.raceId JOIN circuits c ON r.circuitId = c.circuitId
        JOIN drivers d ON x.driverId = d.driverId JOIN constructors k ON x.constructorId = k.constructorId
        """,
    )
    dc = marts.read_drivers_constructors_results(spark, layers).drop("created_date")
    assert_same_rows(
        dc,
        sf0001,
        """
        SELECT x.driverId AS driver_id, x.constructorId AS constructor_id, x.points, x.position,
               d.name.forename || ' ' || d.name.surname AS driver_name, k.name AS team, r.year AS race_year
        FROM results x JOIN drivers d ON x.driverId = d.driverId JOIN constructors k ON x.constructorId = k.constructorId
        JOIN races r ON x.raceId = r.raceId
        """,
    )


def test_partition_inventory_and_detail_describe_the_races_write(spark, sf001):
    layers = Layers.under(tempfile.mkdtemp(prefix="pitwall-inv-") + "/lake", processed_db="t_i_p", presentation_db="t_i_q")
    ingest.ingest_from_landing(spark, "races", sf001, layers)
    inv = partition_inventory(spark, layers.processed("races")).toPandas()
    want = _pandas(sf001, "races").groupby("year").size()
    assert dict(zip(inv["race_year"], inv["row_count"])) == want.to_dict()
    assert (inv["file_count"] >= 1).all()
    detail = table_detail(spark, layers.processed("races")).first()
    assert detail["format"] == "parquet" and detail["partition_columns"] == ["race_year"]
    assert detail["num_files"] >= len(want) and detail["size_in_bytes"] > 0


def test_clinch_round_matches_brute_force(spark, sf001):
    got = {r["season"]: r for r in results.championship_clinch_round(spark, sf001).collect()}
    v = _valid_results(sf001)
    v["pts"] = v["points"].fillna(0.0).astype(float)
    for season, s in v.groupby("year"):
        order = (
            s[["raceId", "date"]].drop_duplicates()
            .assign(_nat=lambda x: x["date"].isna())
            .sort_values(["_nat", "date", "raceId"])["raceId"].tolist()
        )
        finals = s.groupby("driverId").agg(points=("pts", "sum"), wins=("position", lambda p: int((p == 1).sum())))
        finals = finals.reset_index().sort_values(["points", "wins", "driverId"], ascending=[False, False, True])
        champ = int(finals.iloc[0]["driverId"])
        race_max = s.groupby("raceId")["pts"].max()
        first = None
        for i, race in enumerate(order):
            done = s[s["raceId"].isin(order[: i + 1])]
            totals = done.groupby("driverId")["pts"].sum()
            champ_total = totals.get(champ, 0.0)
            rivals = totals.drop(champ, errors="ignore")
            rival = rivals.max() if len(rivals) else 0.0
            remaining = race_max.loc[order[i + 1:]].sum() if i + 1 < len(order) else 0.0
            if champ_total - rival - remaining > 0:
                first = (race, i + 1)
                break
        row = got[season]
        assert row["champion_driver_id"] == champ
        assert row["season_races"] == len(order)
        if first is None:
            assert row["clinch_race_id"] is None
        else:
            assert (row["clinch_race_id"], row["clinch_race_number"]) == first
            assert row["races_remaining"] == len(order) - first[1]


def test_points_grid_matches_pandas_pivot(spark, sf001):
    grid = results.season_points_grid(spark, sf001).toPandas()
    v = _valid_results(sf001)
    v["pts"] = v["points"].fillna(0.0).astype(float)
    pivot = v.pivot_table(index=["year", "driverId"], columns="round", values="pts", aggfunc="sum", fill_value=0.0)
    assert len(grid) == len(pivot)
    rounds = sorted(pivot.columns)
    assert [c for c in grid.columns if c.startswith("round_")] == [f"round_{r}" for r in rounds]
    g = grid.set_index(["season", "driver_id"]).sort_index()
    for r in rounds:
        np.testing.assert_allclose(g[f"round_{r}"].to_numpy(), pivot[r].sort_index().to_numpy())
    np.testing.assert_allclose(g["total_points"].to_numpy(), pivot.sum(axis=1).sort_index().to_numpy())


def test_style_clusters_cover_each_profiled_driver_once(spark, sf001):
    f = Feeds(spark, sf001)
    out = models.style_clusters(f.drivers, f.results, f.lap_times, k=4).toPandas()
    assert out["driver_id"].is_unique
    assert set(out["cluster"]) <= {0, 1, 2, 3} and out["cluster"].nunique() > 1
    known = set(_pandas(sf001, "drivers")["driverId"])
    assert set(out["driver_id"]) <= known


def test_delivery_windows_count_every_row_and_drop_late_deliveries(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="pitwall-windows-")
    races = Feeds(spark, sf0001).races
    got = streams.stream_lap_delivery_windows(spark, sf0001).toPandas()
    laps = _pandas(sf0001, "lap_times")
    want = laps.groupby(["raceId", "file_date"]).size()
    assert len(got) == len(want)
    assert dict(zip(zip(got["race_id"], got["window_start"].dt.date), got["lap_rows"])) == {
        (r, d): n for (r, d), n in want.items()
    }
    # Two deliveries made up for the test: the second is dated long before the first,
    # beyond the 14-day watermark, so its rows are dropped.
    rows = [(1, 1, 1, 1, "1:30.000", 90000, dt.date(2020, 6, 1)), (1, 2, 1, 2, "1:31.000", 91000, dt.date(2020, 6, 1))]
    late = [(1, 3, 1, 3, "1:32.000", 92000, dt.date(2020, 1, 1))]
    spark.createDataFrame(rows, schemas.LAP_TIMES_DELIVERED).write.parquet(f"{landing}/laps/a")
    paths = streams.StreamPaths(Layers.under(f"{landing}/lake"), "windows_case")

    def run():
        src = streams.stream_feed(spark, f"{landing}/laps/*", schemas.LAP_TIMES_DELIVERED)
        return streams.latest_updates(streams.delivery_windows(src, races), paths, ["race_id", "window_start"])

    run()
    spark.createDataFrame(late, schemas.LAP_TIMES_DELIVERED).write.parquet(f"{landing}/laps/b")
    out = run().select("window_start", "lap_rows").collect()
    assert [(r["window_start"].date(), r["lap_rows"]) for r in out] == [(dt.date(2020, 6, 1), 2)]


def _plackett_luce_reference(orders: list[list[int]], rounds: int) -> dict[int, float]:
    """The same minorise-maximise rounds, written directly over Python lists."""
    drivers = sorted({d for o in orders for d in o})
    w = {d: 1.0 for d in drivers}
    picked = {d: sum(1 for o in orders for i, x in enumerate(o) if x == d and i < len(o) - 1) for d in drivers}
    for _ in range(rounds):
        exposure = {d: 0.0 for d in drivers}
        for o in orders:
            remaining = [sum(w[x] for x in o[i:]) for i in range(len(o))]
            for i, d in enumerate(o):
                exposure[d] += sum(1.0 / remaining[s] for s in range(min(i + 1, len(o) - 1)))
        w = {d: (picked[d] + 1.0) / (exposure[d] + 2.0 / (w[d] + 1.0)) for d in drivers}
    return {d: float(np.log(w[d])) for d in drivers}


def test_strengths_are_settled(spark, sf0001):
    got = {r["driver_id"]: r["strength"] for r in models.driver_strength_ratings(spark, sf0001).collect()}
    v = _valid_results(sf0001)
    v = v[v["positionOrder"].notna() & v["driverId"].notna()]
    orders = []
    for _, race in v.groupby("raceId"):
        if len(race) >= 2:
            orders.append(race.sort_values(["positionOrder", "resultId"])["driverId"].astype(int).tolist())
    want = _plackett_luce_reference(orders, 2000)
    assert set(got) == set(want)
    for d, s in want.items():
        assert abs(got[d] - s) < 0.05


def test_lap_quarantine_stream_accounts_for_every_row(spark, odd):
    quarantine = streams.stream_lap_quarantine(spark, odd)
    layers = Layers.for_input(spark, odd)
    accepted = spark.read.parquet(streams.StreamPaths(layers, "lap_quarantine").output + "/accepted")
    total = _pandas(odd, "lap_times").shape[0]
    assert accepted.count() + quarantine.count() == total
    assert accepted.where(F.col("milliseconds").isNull()).count() == 0


def test_validation_splits_every_row_and_clean_rows_pass_every_rule(spark, odd):
    from pitwall.plans import quality

    quarantine = quality.validate_results(spark, odd)
    layers = Layers.for_input(spark, odd)
    clean = spark.table(layers.processed("results_clean"))
    raw = _pandas(odd, "results")
    assert clean.count() + quarantine.count() == len(raw)
    c = clean.toPandas()
    assert not c.duplicated().any()
    assert c["raceId"].isin(set(_pandas(odd, "races")["raceId"])).all()
    assert c["driverId"].isin(set(_pandas(odd, "drivers")["driverId"])).all()
    assert c["constructorId"].isin(set(_pandas(odd, "constructors")["constructorId"])).all()
    assert c["points"].notna().all()


def test_all_season_standings_agree_with_latest_season(spark, sf001):
    from pitwall.plans import standings

    every = standings.season_standings_all_years(spark, sf001)
    latest_year = every.select(F.max("race_year")).first()[0]
    some = {
        (r["driver_name"], r["team"]): (r["wins"], r["points"])
        for r in every.where(F.col("race_year") == latest_year).collect()
    }
    latest = {(r["driver_name"], r["team"]): (r["Wins"], r["Points"]) for r in standings.latest_season_standings(spark, sf001).collect()}
    assert some == latest
