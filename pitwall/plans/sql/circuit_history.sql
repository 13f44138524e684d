WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
h AS (SELECT circuitId, count(*) AS n, min(year) AS fs, max(year) AS ls FROM races GROUP BY 1),
w AS (SELECT r.circuitId, count(DISTINCT v.driverId) AS dw FROM v JOIN races r ON v.raceId = r.raceId WHERE v.position = 1 GROUP BY 1)
SELECT c.circuitId AS circuit_id, c.name, coalesce(h.n, 0) AS races_hosted, h.fs AS first_season, h.ls AS last_season,
       coalesce(w.dw, 0) AS distinct_winners
FROM circuits c LEFT JOIN h ON c.circuitId = h.circuitId LEFT JOIN w ON c.circuitId = w.circuitId
