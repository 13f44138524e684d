WITH d AS (SELECT DISTINCT * FROM lap_times)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps_recorded, count(milliseconds) AS timed_laps,
       min(milliseconds) AS min_ms, avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms
FROM d GROUP BY 1, 2
