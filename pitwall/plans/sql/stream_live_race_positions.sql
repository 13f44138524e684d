WITH m AS (SELECT raceId, driverId, max(lap) AS last_lap, count(*) AS laps_seen FROM lap_times GROUP BY 1, 2)
SELECT m.raceId AS race_id, m.driverId AS driver_id, m.last_lap,
       (SELECT min(l.position) FROM lap_times l WHERE l.raceId = m.raceId AND l.driverId = m.driverId AND l.lap = m.last_lap) AS position,
       m.laps_seen
FROM m
