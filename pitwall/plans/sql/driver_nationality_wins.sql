WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
SELECT r.year AS season, lower(trim(d.nationality)) AS nationality_key,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(DISTINCT CASE WHEN position BETWEEN 1 AND 3 THEN v.driverId END) AS drivers
FROM v JOIN races r ON v.raceId = r.raceId JOIN drivers d ON v.driverId = d.driverId
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE position BETWEEN 1 AND 3) > 0
