WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
SELECT v.resultId AS result_id, q.qualifyId AS qualify_id, v.raceId AS race_id, v.driverId AS driver_id,
       q.position AS qualifying_position, v.grid, v.grid - q.position AS shift
FROM v JOIN qualifying q ON v.raceId = q.raceId AND v.driverId = q.driverId
WHERE v.grid IS NULL OR q.position IS NULL OR v.grid <> q.position
