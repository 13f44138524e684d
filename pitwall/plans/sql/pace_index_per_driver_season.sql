WITH d AS (SELECT DISTINCT l.*, r.year AS season FROM lap_times l JOIN races r ON l.raceId = r.raceId WHERE l.milliseconds IS NOT NULL),
car AS (SELECT season, raceId, driverId, median(milliseconds)::DOUBLE AS cm FROM d GROUP BY 1, 2, 3),
race AS (SELECT raceId, median(milliseconds)::DOUBLE AS rm FROM d GROUP BY 1)
SELECT season, driverId AS driver_id, count(*) AS races, avg(cm / rm) AS pace_index
FROM car JOIN race USING (raceId) GROUP BY 1, 2
