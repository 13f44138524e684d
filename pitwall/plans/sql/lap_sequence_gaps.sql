WITH m AS (SELECT raceId, driverId, max(lap) AS m FROM lap_times GROUP BY 1, 2),
s AS (SELECT raceId, driverId, unnest(range(1, m + 1)) AS n FROM m WHERE m >= 1)
SELECT s.raceId AS race_id, s.driverId AS driver_id, CAST(s.n AS INTEGER) AS missing_lap
FROM s ANTI JOIN lap_times l ON l.raceId = s.raceId AND l.driverId = s.driverId AND l.lap = s.n
