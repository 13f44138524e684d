WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
SELECT r.year AS season, v.constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE position IS NULL) AS not_classified,
       (count(*) FILTER (WHERE position IS NULL))::DOUBLE / count(*) AS rate
FROM v JOIN races r ON v.raceId = r.raceId GROUP BY 1, 2
