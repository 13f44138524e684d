SELECT year AS season, count(*) AS races, min(date) AS first_date, max(date) AS last_date, count(DISTINCT circuitId) AS circuits_used,
       count(*) FILTER (WHERE circuitId IS NULL OR circuitId NOT IN (SELECT circuitId FROM circuits)) AS unknown_circuit_races
FROM races GROUP BY 1
