WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
w AS (
  SELECT r.year AS season, v.driverId AS driver_id, v.raceId AS race_id,
         CAST(r.date - CAST(try_strptime(d.dob, '%Y-%m-%d') AS DATE) AS INTEGER) AS age_days
  FROM v JOIN races r ON v.raceId = r.raceId JOIN drivers d ON v.driverId = d.driverId
  WHERE v.position = 1 AND r.date IS NOT NULL AND regexp_full_match(d.dob, '\d{4}-\d{2}-\d{2}')
    AND try_strptime(d.dob, '%Y-%m-%d') IS NOT NULL)
SELECT season, driver_id, race_id, age_days FROM w
QUALIFY row_number() OVER (PARTITION BY season ORDER BY age_days, race_id, driver_id) = 1
