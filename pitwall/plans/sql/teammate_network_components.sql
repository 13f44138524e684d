WITH RECURSIVE v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
e AS (SELECT DISTINCT a.driverId AS s, b.driverId AS d FROM v a JOIN v b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
      WHERE a.driverId IS NOT NULL AND b.driverId IS NOT NULL),
reach(s, d) AS (SELECT s, d FROM e UNION SELECT reach.s, e.d FROM reach JOIN e ON reach.d = e.s),
comp AS (SELECT s AS driver_id, min(d) AS component_id FROM reach GROUP BY s)
SELECT driver_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
