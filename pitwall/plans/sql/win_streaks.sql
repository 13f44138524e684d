WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
e AS (SELECT v.*, row_number() OVER (PARTITION BY v.driverId ORDER BY r.date ASC NULLS LAST, v.raceId, v.resultId) AS idx
      FROM v JOIN races r ON v.raceId = r.raceId),
w AS (SELECT *, idx - row_number() OVER (PARTITION BY driverId ORDER BY idx) AS island FROM e WHERE position = 1),
s AS (SELECT driverId, island, count(*) AS len, min(idx) AS start_idx, arg_min(raceId, idx) AS start_race, arg_max(raceId, idx) AS end_race
      FROM w GROUP BY 1, 2)
SELECT driverId AS driver_id, CAST(len AS INTEGER) AS longest_streak, start_race AS start_race_id, end_race AS end_race_id
FROM s QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY len DESC, start_idx) = 1
