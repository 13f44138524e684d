WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
c AS (
  SELECT v.constructorId AS constructor_id, count(*) AS entries,
         count(*) FILTER (WHERE position = 1) AS wins,
         sum(coalesce(points::DOUBLE, 0)) AS points,
         count(DISTINCT r.year) AS seasons, min(r.year) AS first_season, max(r.year) AS last_season
  FROM v LEFT JOIN races r ON v.raceId = r.raceId GROUP BY 1)
SELECT c.constructor_id, k.name AS team, entries, wins, points, seasons, first_season, last_season
FROM c LEFT JOIN constructors k ON c.constructor_id = k.constructorId
