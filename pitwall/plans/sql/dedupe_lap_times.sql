SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds, file_date FROM lap_times
