WITH v AS (
  SELECT *, file_date = min(file_date) OVER w AS is_old, file_date = max(file_date) OVER w AS is_new FROM results WINDOW w AS (PARTITION BY resultId)
), m AS (
  SELECT a.raceId AS race_id, a.year AS race_year, a.name AS race_name,
    CASE WHEN regexp_full_match(a.time, '\d{2}:\d{2}:\d{2}') THEN try_strptime(CAST(a.date AS VARCHAR) || ' ' || a.time, '%Y-%m-%d %H:%M:%S') END AS race_date,
    c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
    d.nationality AS driver_nationality, k.name AS team, v.fastestLap AS fastest_lap, v.time AS race_time, v.points, v.position,
    is_new::INT - is_old::INT AS held
  FROM v JOIN races a USING (raceId) JOIN circuits c USING (circuitId) JOIN drivers d USING (driverId) JOIN constructors k USING (constructorId)
)
SELECT CASE WHEN sum(held) > 0 THEN 'added' ELSE 'removed' END AS change, abs(sum(held))::BIGINT AS copies, * EXCLUDE (held)
FROM m GROUP BY ALL HAVING sum(held) <> 0
