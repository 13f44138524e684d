WITH e AS (SELECT q.*, r.year AS season FROM qualifying q JOIN races r ON q.raceId = r.raceId)
SELECT a.season, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b, count(*) AS sessions,
       count(*) FILTER (WHERE a.position < b.position) AS a_ahead, count(*) FILTER (WHERE a.position > b.position) AS b_ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4
