WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
c AS (SELECT raceId, driverId, bool_or(coalesce(position = 1, false)) AS won, bool_or(coalesce(position BETWEEN 1 AND 3, false)) AS podium FROM v GROUP BY 1, 2),
l AS (SELECT l.*, c.won, c.podium FROM (SELECT DISTINCT * FROM lap_times) l JOIN c ON l.raceId = c.raceId AND l.driverId = c.driverId WHERE lap >= 1),
n AS (SELECT *, max(lap) OVER (PARTITION BY raceId) AS length FROM l)
SELECT ((10 * lap + length - 1) // length)::INT AS stage, position AS running_position, count(*) AS car_laps,
       avg(won::INT) AS win_chance, avg(podium::INT) AS podium_chance
FROM n GROUP BY 1, 2
