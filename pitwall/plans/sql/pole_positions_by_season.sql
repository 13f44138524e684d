SELECT r.year AS season, q.driverId AS driver_id, count(*) AS poles, count(DISTINCT q.raceId) AS races
FROM qualifying q JOIN races r ON q.raceId = r.raceId WHERE q.position = 1 GROUP BY 1, 2
