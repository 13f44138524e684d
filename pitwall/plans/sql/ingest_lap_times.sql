SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, 'The Ergast API' AS data_source
FROM lap_times
