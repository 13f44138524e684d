WITH rr AS (
  SELECT r.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name, k.name AS team, x.points, x.position
  FROM results x JOIN races r ON x.raceId = r.raceId JOIN circuits c ON r.circuitId = c.circuitId
  JOIN drivers d ON x.driverId = d.driverId JOIN constructors k ON x.constructorId = k.constructorId)
SELECT race_year, count(*) AS row_count FROM rr GROUP BY race_year
