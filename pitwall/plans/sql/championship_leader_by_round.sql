WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
e AS (SELECT v.*, r.year AS season, r.date FROM v JOIN races r ON v.raceId = r.raceId),
ro AS (SELECT season, raceId, row_number() OVER (PARTITION BY season ORDER BY date ASC NULLS LAST, raceId) AS idx
       FROM (SELECT DISTINCT season, raceId, date FROM e)),
dr AS (SELECT DISTINCT season, driverId FROM e),
tot AS (
  SELECT ro.season, ro.raceId, ro.idx, dr.driverId,
         (SELECT sum(coalesce(e.points::DOUBLE, 0)) FROM e JOIN ro r2 ON e.raceId = r2.raceId AND e.season = r2.season
           WHERE e.season = ro.season AND e.driverId = dr.driverId AND r2.idx <= ro.idx) AS total,
         (SELECT count(*) FROM e JOIN ro r2 ON e.raceId = r2.raceId AND e.season = r2.season
           WHERE e.season = ro.season AND e.driverId = dr.driverId AND r2.idx <= ro.idx) AS n
  FROM ro JOIN dr ON ro.season = dr.season)
SELECT season, raceId AS race_id, driverId AS driver_id, total AS cumulative_points
FROM tot WHERE n > 0 QUALIFY total = max(total) OVER (PARTITION BY season, raceId)
