WITH d AS (SELECT DISTINCT * FROM lap_times),
p AS (SELECT a.raceId, a.driverId,
             count(*) FILTER (WHERE a.position <> b.position) AS changes,
             count(*) FILTER (WHERE b.position < a.position) AS gained,
             count(*) FILTER (WHERE b.position > a.position) AS lost
      FROM d a JOIN d b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap + 1 GROUP BY 1, 2),
k AS (SELECT DISTINCT raceId, driverId FROM d)
SELECT k.raceId AS race_id, k.driverId AS driver_id, coalesce(changes, 0) AS changes, coalesce(gained, 0) AS gained,
       coalesce(lost, 0) AS lost
FROM k LEFT JOIN p ON k.raceId = p.raceId AND k.driverId = p.driverId
