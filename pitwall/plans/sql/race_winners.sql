WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
w AS (
  SELECT raceId, count(*) AS winner_count, arg_min(driverId, resultId) AS d, arg_min(constructorId, resultId) AS c,
         arg_min(milliseconds, resultId) AS ms
  FROM v WHERE position = 1 GROUP BY raceId)
SELECT r.raceId AS race_id, r.year AS season, r.date AS race_date, CAST(coalesce(w.winner_count, 0) AS BIGINT) AS winner_count,
       w.d AS winner_driver_id, w.c AS winner_constructor_id, w.ms AS winner_ms
FROM races r LEFT JOIN w ON r.raceId = w.raceId
