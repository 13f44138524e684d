SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, position,
       q1, q2, q3, 'The Ergast API' AS data_source
FROM qualifying
