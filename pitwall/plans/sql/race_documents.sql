WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
l AS (SELECT raceId, driverId, list({'lap': lap, 'position': position, 'milliseconds': milliseconds} ORDER BY lap, position, milliseconds NULLS FIRST) AS laps
      FROM (SELECT DISTINCT * FROM lap_times) GROUP BY 1, 2),
e AS (SELECT v.raceId, list({'result_id': v.resultId, 'driver_id': v.driverId, 'driver_name': d.name.forename || ' ' || d.name.surname, 'team': t.name,
                             'grid': v.grid, 'position': v.position, 'points': v.points, 'laps': coalesce(l.laps, [])} ORDER BY v.positionOrder, v.resultId) AS entries
      FROM v LEFT JOIN drivers d ON v.driverId = d.driverId LEFT JOIN constructors t ON v.constructorId = t.constructorId
      LEFT JOIN l ON v.raceId = l.raceId AND v.driverId = l.driverId GROUP BY 1)
SELECT r.raceId AS race_id, r.year AS season, r.name AS race_name, c.name AS circuit, coalesce(e.entries, []) AS entries
FROM races r LEFT JOIN circuits c ON r.circuitId = c.circuitId LEFT JOIN e ON r.raceId = e.raceId
