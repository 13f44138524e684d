WITH r AS (SELECT *, row_number() OVER (PARTITION BY resultId, raceId, driverId, constructorId, number, grid, position, positionText,
                                         positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,
                                         fastestLapSpeed, statusId, file_date) AS copy FROM results)
SELECT resultId AS result_id, file_date,
       CASE WHEN copy > 1 THEN 'repeat'
            WHEN raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) OR raceId IS NULL THEN 'unknown_race'
            WHEN driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) OR driverId IS NULL THEN 'unknown_driver'
            WHEN constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL) OR constructorId IS NULL THEN 'unknown_constructor'
            WHEN points IS NULL THEN 'null_points' END AS reason
FROM r WHERE copy > 1 OR raceId IS NULL OR driverId IS NULL OR constructorId IS NULL OR points IS NULL
   OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
   OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
   OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
