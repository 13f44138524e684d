WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
tl AS (SELECT raceId, driverId, count(DISTINCT lap) AS timed_laps FROM lap_times GROUP BY 1, 2),
ch AS (SELECT v.*, coalesce(tl.timed_laps, 0) AS tlaps FROM v LEFT JOIN tl ON v.raceId = tl.raceId AND v.driverId = tl.driverId
       WHERE v.raceId IN (SELECT raceId FROM lap_times))
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, laps AS result_laps, tlaps AS timed_laps
FROM ch WHERE laps IS NULL OR laps <> tlaps
