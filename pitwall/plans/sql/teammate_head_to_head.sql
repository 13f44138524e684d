WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
e AS (SELECT v.*, r.year AS season FROM v JOIN races r ON v.raceId = r.raceId)
SELECT a.season, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races_together,
       count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS a_ahead,
       count(*) FILTER (WHERE a.positionOrder > b.positionOrder) AS b_ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4
