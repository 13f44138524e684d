WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
SELECT v.driverId AS driver_id, r.year AS season, list_sort(list_distinct(list(constructorId))) AS teams,
       CAST(count(DISTINCT constructorId) AS INTEGER) AS n_teams, count(*) AS entries,
       count(DISTINCT constructorId) > 1 AS changed_team
FROM v JOIN races r ON v.raceId = r.raceId GROUP BY 1, 2
