WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
e AS (SELECT v.*, r.year AS season, r.date FROM v JOIN races r ON v.raceId = r.raceId)
SELECT season, raceId AS race_id, resultId AS result_id, driverId AS driver_id, coalesce(points::DOUBLE, 0) AS race_points,
       sum(coalesce(points::DOUBLE, 0)) OVER (PARTITION BY season, driverId ORDER BY date ASC NULLS LAST, raceId
                                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM e
