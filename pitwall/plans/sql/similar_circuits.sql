WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
x AS (SELECT v.driverId, r.circuitId, v.positionOrder FROM v JOIN races r ON v.raceId = r.raceId),
u AS (SELECT driverId, avg(positionOrder) AS usual FROM x GROUP BY 1),
e AS (SELECT x.driverId, x.circuitId, round(avg(positionOrder) - any_value(usual), 9) AS edge FROM x JOIN u ON x.driverId = u.driverId GROUP BY 1, 2)
SELECT a.circuitId AS circuit_a, b.circuitId AS circuit_b, count(*) AS shared_drivers,
       CASE WHEN min(a.edge) < max(a.edge) AND min(b.edge) < max(b.edge) THEN corr(a.edge, b.edge) END AS similarity
FROM e a JOIN e b ON a.driverId = b.driverId AND a.circuitId < b.circuitId GROUP BY 1, 2 HAVING count(*) >= 10
