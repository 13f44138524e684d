WITH mart AS (
  SELECT a.year AS race_year, r.points FROM results r JOIN races a ON r.raceId = a.raceId
  JOIN circuits c ON a.circuitId = c.circuitId JOIN drivers d ON r.driverId = d.driverId
  JOIN constructors k ON r.constructorId = k.constructorId
), touched AS (
  SELECT DISTINCT a.year FROM results r JOIN races a ON r.raceId = a.raceId WHERE r.file_date > DATE '2020-12-31'
)
SELECT race_year, count(*) AS mart_rows, sum(points::DOUBLE) AS points, race_year IN (SELECT year FROM touched) AS rewritten
FROM mart GROUP BY race_year
