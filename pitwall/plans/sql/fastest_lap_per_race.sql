WITH t AS (SELECT * FROM lap_times WHERE milliseconds IS NOT NULL),
b AS (SELECT raceId, min(milliseconds) AS best_ms FROM t GROUP BY raceId)
SELECT DISTINCT t.raceId AS race_id, t.driverId AS driver_id, t.lap, b.best_ms
FROM t JOIN b ON t.raceId = b.raceId AND t.milliseconds = b.best_ms
