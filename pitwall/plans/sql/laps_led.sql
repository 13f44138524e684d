WITH d AS (SELECT DISTINCT * FROM lap_times),
p AS (SELECT raceId, driverId, count(*) AS laps_led FROM d WHERE position = 1 GROUP BY 1, 2),
s AS (SELECT p.*, r.year AS season FROM p LEFT JOIN races r ON p.raceId = r.raceId)
SELECT raceId AS race_id, driverId AS driver_id, season, laps_led,
       CASE WHEN season IS NOT NULL THEN CAST(sum(laps_led) OVER (PARTITION BY driverId, season) AS BIGINT) END AS season_laps_led
FROM s
