WITH d AS (SELECT DISTINCT * FROM lap_times),
p AS (SELECT a.raceId, count(*) AS pairs, count(*) FILTER (WHERE a.position <> b.position) AS changes
      FROM d a JOIN d b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap + 1 GROUP BY 1)
SELECT r.circuitId AS circuit_id, count(DISTINCT p.raceId) AS races, sum(pairs)::BIGINT AS transitions,
       sum(changes)::BIGINT AS position_changes, sum(changes)::DOUBLE / sum(pairs) AS overtaking_index
FROM p JOIN races r ON p.raceId = r.raceId GROUP BY 1
