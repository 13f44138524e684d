WITH t AS (SELECT * FROM lap_times WHERE milliseconds IS NOT NULL),
b AS (SELECT raceId, min(milliseconds) AS best_ms, count(*) AS timed_rows FROM t GROUP BY 1)
SELECT b.raceId AS race_id, b.best_ms,
       (SELECT count(*) FROM (SELECT DISTINCT driverId, lap FROM t WHERE t.raceId = b.raceId AND t.milliseconds = b.best_ms)) AS holders,
       b.timed_rows
FROM b
