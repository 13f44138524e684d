WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
e AS (SELECT v.*, r.date, row_number() OVER (PARTITION BY v.driverId ORDER BY r.date ASC NULLS LAST, v.raceId, v.resultId) AS idx
      FROM v JOIN races r ON v.raceId = r.raceId)
SELECT driverId AS driver_id, raceId AS first_win_race_id, date AS first_win_date, CAST(idx - 1 AS BIGINT) AS entries_before
FROM e WHERE position = 1 QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY idx) = 1
