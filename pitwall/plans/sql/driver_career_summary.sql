WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
c AS (
  SELECT v.driverId AS driver_id, count(*) AS entries,
         count(*) FILTER (WHERE position = 1) AS wins,
         count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
         count(*) FILTER (WHERE grid = 1) AS poles,
         sum(coalesce(points::DOUBLE, 0)) AS points,
         min(position) AS best_finish, min(r.year) AS first_season, max(r.year) AS last_season
  FROM v LEFT JOIN races r ON v.raceId = r.raceId GROUP BY 1)
SELECT c.driver_id, d.name.forename || ' ' || d.name.surname AS driver_name, entries, wins, podiums, poles, points,
       best_finish, first_season, last_season
FROM c LEFT JOIN drivers d ON c.driver_id = d.driverId
