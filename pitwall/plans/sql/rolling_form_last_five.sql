WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
e AS (SELECT v.*, r.date FROM v JOIN races r ON v.raceId = r.raceId)
SELECT resultId AS result_id, driverId AS driver_id, raceId AS race_id,
       sum(coalesce(points::DOUBLE, 0)) OVER w AS form_points, CAST(count(*) OVER w AS INTEGER) AS window_entries
FROM e WINDOW w AS (PARTITION BY driverId ORDER BY date ASC NULLS LAST, raceId, resultId ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
