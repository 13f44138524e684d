WITH d AS (SELECT DISTINCT * FROM lap_times),
bad AS (SELECT DISTINCT raceId, driverId FROM (SELECT raceId, driverId, lap FROM d GROUP BY 1, 2, 3 HAVING count(*) > 1)),
c AS (SELECT d.* FROM d ANTI JOIN bad ON d.raceId = bad.raceId AND d.driverId = bad.driverId WHERE d.lap >= 1),
e AS (SELECT raceId, driverId, lap,
             sum(milliseconds::BIGINT) OVER w AS elapsed_ms, count(milliseconds) OVER w AS n
      FROM c WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT raceId AS race_id, lap, driverId AS driver_id, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM e WHERE n = lap
