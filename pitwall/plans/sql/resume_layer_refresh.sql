SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'results', count(*) FROM results
UNION ALL SELECT 'lap_times', count(*) FROM lap_times
UNION ALL SELECT 'race_results', count(*) FROM results x JOIN races r ON x.raceId = r.raceId JOIN circuits c ON r.circuitId = c.circuitId
  JOIN drivers d ON x.driverId = d.driverId JOIN constructors k ON x.constructorId = k.constructorId
UNION ALL SELECT 'drivers_constructors_results', count(*) FROM results x JOIN races r ON x.raceId = r.raceId
  JOIN drivers d ON x.driverId = d.driverId JOIN constructors k ON x.constructorId = k.constructorId
