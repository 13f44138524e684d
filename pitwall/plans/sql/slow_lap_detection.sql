WITH d AS (SELECT DISTINCT * FROM lap_times WHERE milliseconds IS NOT NULL),
m AS (SELECT raceId, driverId, median(milliseconds)::DOUBLE AS median_ms FROM d GROUP BY 1, 2)
SELECT d.raceId AS race_id, d.driverId AS driver_id, d.lap, d.milliseconds, m.median_ms, d.milliseconds - m.median_ms AS excess_ms
FROM d JOIN m ON d.raceId = m.raceId AND d.driverId = m.driverId
WHERE d.lap > 1 AND d.milliseconds >= m.median_ms + 15000
