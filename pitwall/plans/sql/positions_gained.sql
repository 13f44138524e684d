WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
SELECT r.year AS season, v.driverId AS driver_id, count(*) AS starts, avg((grid - position)::DOUBLE) AS avg_gain,
       CAST(max(grid - position) AS INTEGER) AS best_gain
FROM v JOIN races r ON v.raceId = r.raceId
WHERE grid > 0 AND position IS NOT NULL
GROUP BY 1, 2
