WITH d AS (SELECT DISTINCT * FROM lap_times)
SELECT raceId AS race_id, count(*) AS timed_laps, median(milliseconds)::DOUBLE AS median_ms
FROM d WHERE milliseconds IS NOT NULL GROUP BY 1
