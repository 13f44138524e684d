SELECT raceId AS race_id, driverId AS driver_id, lap, file_date,
       CASE WHEN raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) THEN 'unknown_race' ELSE 'no_time' END AS reason
FROM lap_times
WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) OR milliseconds IS NULL
