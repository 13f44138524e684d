WITH d AS (SELECT DISTINCT * FROM lap_times),
shared AS (SELECT DISTINCT raceId, driverId FROM d GROUP BY raceId, driverId, lap HAVING count(*) > 1),
t AS (
  SELECT d.*, median(milliseconds) OVER (PARTITION BY raceId, driverId) AS median_ms
  FROM d ANTI JOIN shared USING (raceId, driverId) WHERE milliseconds IS NOT NULL
), b AS (
  SELECT *, lap < 2 OR milliseconds >= median_ms + 15000 AS slow, count(*) FILTER (lap < 2 OR milliseconds >= median_ms + 15000)
    OVER (PARTITION BY raceId, driverId ORDER BY lap) AS breaks FROM t
)
SELECT raceId AS race_id, driverId AS driver_id, row_number() OVER (PARTITION BY raceId, driverId ORDER BY breaks) AS stint,
  min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
  CASE WHEN count(*) > 1 THEN regr_slope(milliseconds, lap) END AS slope_ms_per_lap
FROM b WHERE NOT slow GROUP BY raceId, driverId, breaks
