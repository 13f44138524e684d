WITH refs AS (
  SELECT 'races.circuitId' AS reference, circuitId AS v, circuitId IN (SELECT circuitId FROM circuits) AS hit FROM races
  UNION ALL SELECT 'results.raceId', raceId, raceId IN (SELECT raceId FROM races) FROM results
  UNION ALL SELECT 'qualifying.raceId', raceId, raceId IN (SELECT raceId FROM races) FROM qualifying
  UNION ALL SELECT 'lap_times.raceId', raceId, raceId IN (SELECT raceId FROM races) FROM lap_times
  UNION ALL SELECT 'results.driverId', driverId, driverId IN (SELECT driverId FROM drivers) FROM results
  UNION ALL SELECT 'qualifying.driverId', driverId, driverId IN (SELECT driverId FROM drivers) FROM qualifying
  UNION ALL SELECT 'lap_times.driverId', driverId, driverId IN (SELECT driverId FROM drivers) FROM lap_times
  UNION ALL SELECT 'results.constructorId', constructorId, constructorId IN (SELECT constructorId FROM constructors) FROM results
  UNION ALL SELECT 'qualifying.constructorId', constructorId, constructorId IN (SELECT constructorId FROM constructors) FROM qualifying)
SELECT reference, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL OR NOT coalesce(hit, false)) AS dangling_rows,
       count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT coalesce(hit, false)) AS dangling_values
FROM refs GROUP BY reference
