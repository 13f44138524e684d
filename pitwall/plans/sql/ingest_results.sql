SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position,
       positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime,
       fastestLapSpeed AS fastest_lap_speed, statusId, 'The Ergast API' AS data_source
FROM results
