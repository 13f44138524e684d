"""Exact k nearest neighbours on the sphere without comparing all pairs.

Points are placed on the unit sphere, where the straight-line (chord) distance grows
with the great-circle distance, and bucketed into a cubic grid of cell size ``s``.
Each query point is joined only with the points of its 27 surrounding cells, which
contain every point within chord distance ``s``. A query is settled when its k-th
nearest candidate lies within ``s``; the rest retry with a doubled cell size. Once
``s`` exceeds the sphere's diameter every point is a candidate, so the loop ends
with every query settled and the answer exact.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import haversine_km, unit_vector
from pitwall.session import cut_lineage

C = F.col
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    lat_col: str,
    lng_col: str,
    k: int,
    start_cell: float | None = None,
) -> DataFrame:
    """For every point, its ``k`` nearest other points: (id, neighbour_id, rank, distance_km).

    Ranks order by distance, ties by the smaller neighbour id. Points with a NULL
    coordinate take no part.
    """
    xyz = unit_vector(C(lat_col), C(lng_col))
    pts = points.where(C(lat_col).isNotNull() & C(lng_col).isNotNull()).select(
        C(id_col).alias("pid"), C(lat_col).alias("lat"), C(lng_col).alias("lng"),
        xyz[0].alias("x"), xyz[1].alias("y"), xyz[2].alias("z"),
    )
    pending = cut_lineage(pts.select("pid"))
    settled: list[DataFrame] = []
    if start_cell is None:
        # N points spread evenly over the sphere (area 4*pi) have their k-th neighbour
        # about 2*sqrt(k/N) away; start there so most queries settle in the first round.
        n = pending.count()
        start_cell = max(2.0 * math.sqrt(k / max(n, 1)), 1e-6)
    size = start_cell
    while True:
        last = size > 2.0
        cells = pts.select("*", *[F.floor(C(a) / size).alias(f"c{a}") for a in "xyz"])
        probes = cells.join(pending, "pid", "left_semi").select(
            C("pid").alias("q"), C("lat").alias("qlat"), C("lng").alias("qlng"),
            C("x").alias("qx"), C("y").alias("qy"), C("z").alias("qz"),
            F.explode(
                F.array(*[F.struct((C("cx") + dx).alias("cx"), (C("cy") + dy).alias("cy"), (C("cz") + dz).alias("cz")) for dx, dy, dz in _OFFSETS])
            ).alias("cell"),
        )
        cand = probes.join(
            cells,
            (C("cell.cx") == cells["cx"]) & (C("cell.cy") == cells["cy"]) & (C("cell.cz") == cells["cz"]) & (C("q") != C("pid")),
        ).select(
            "q",
            C("pid").alias("neighbour_id"),
            haversine_km(C("qlat"), C("qlng"), C("lat"), C("lng")).alias("distance_km"),
            F.sqrt((C("qx") - C("x")) ** 2 + (C("qy") - C("y")) ** 2 + (C("qz") - C("z")) ** 2).alias("chord"),
        )
        w = Window.partitionBy("q").orderBy("distance_km", "neighbour_id")
        top = cand.withColumn("rank", F.row_number().over(w)).where(C("rank") <= k)
        if last:
            settled.append(top)
            break
        stats = top.groupBy("q").agg(F.count("*").alias("n"), F.max("chord").alias("reach"))
        done = stats.where((C("n") >= k) & (C("reach") < size * (1 - 1e-9))).select("q")
        settled.append(top.join(done, "q", "left_semi"))
        pending = cut_lineage(pending.join(done.withColumnRenamed("q", "pid"), "pid", "left_anti"))
        if pending.isEmpty():
            break
        size *= 2
    out = reduce(DataFrame.unionByName, settled)
    return out.select(C("q").alias("id"), "neighbour_id", C("rank").cast("int").alias("rank"), "distance_km")
