WITH rr AS (
  SELECT r.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name, k.name AS team, x.points, x.position
  FROM results x JOIN races r ON x.raceId = r.raceId JOIN circuits c ON r.circuitId = c.circuitId
  JOIN drivers d ON x.driverId = d.driverId JOIN constructors k ON x.constructorId = k.constructorId),
t AS (SELECT race_year, driver_name, team, count(*) FILTER (WHERE position = 1) AS wins, sum(points::DOUBLE) AS points
      FROM rr GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY wins DESC, points DESC NULLS LAST) AS INTEGER) AS standing FROM t
