WITH dc AS (
  SELECT x.constructorId AS constructor_id, k.name AS team, r.year AS race_year, x.points, x.position
  FROM results x JOIN drivers d ON x.driverId = d.driverId JOIN constructors k ON x.constructorId = k.constructorId
  JOIN races r ON x.raceId = r.raceId),
t AS (SELECT constructor_id, team, count(*) FILTER (WHERE position = 1) AS wins, sum(points::DOUBLE) AS points
      FROM dc WHERE race_year = (SELECT max(race_year) FROM dc) GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (ORDER BY wins DESC, points DESC NULLS LAST) AS INTEGER) AS standing FROM t
