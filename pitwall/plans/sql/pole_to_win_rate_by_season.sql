WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
pr AS (
  SELECT r.year AS season, v.raceId, max(CASE WHEN grid = 1 THEN 1 ELSE 0 END) AS has_pole,
         max(CASE WHEN grid = 1 AND position = 1 THEN 1 ELSE 0 END) AS pole_won
  FROM v JOIN races r ON v.raceId = r.raceId GROUP BY 1, 2)
SELECT season, CAST(sum(has_pole) AS BIGINT) AS pole_races, CAST(sum(pole_won) AS BIGINT) AS pole_wins,
       sum(pole_won)::DOUBLE / sum(has_pole) AS rate
FROM pr GROUP BY season HAVING sum(has_pole) > 0
