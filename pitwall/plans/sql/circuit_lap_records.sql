WITH t AS (SELECT l.*, r.circuitId, r.year AS season FROM lap_times l JOIN races r ON l.raceId = r.raceId WHERE l.milliseconds IS NOT NULL),
b AS (SELECT circuitId, min(milliseconds) AS record_ms FROM t GROUP BY circuitId)
SELECT DISTINCT t.circuitId AS circuit_id, t.raceId AS race_id, t.season, t.driverId AS driver_id, t.lap, b.record_ms
FROM t JOIN b ON t.circuitId = b.circuitId AND t.milliseconds = b.record_ms
