WITH d AS (SELECT DISTINCT * FROM lap_times),
shared AS (SELECT DISTINCT raceId, driverId FROM d GROUP BY raceId, driverId, lap HAVING count(*) > 1),
e AS (
  SELECT raceId, driverId, lap, sum(milliseconds) OVER w AS at, count(milliseconds) OVER w AS timed
  FROM d ANTI JOIN shared USING (raceId, driverId)
  WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
), close AS (
  SELECT a.raceId, a.driverId AS driver_a, b.driverId AS driver_b, a.lap, abs(a.at - b.at) AS apart, sign(a.at - b.at) AS behind,
    a.lap - row_number() OVER (PARTITION BY a.raceId, a.driverId, b.driverId ORDER BY a.lap) AS run
  FROM e a JOIN e b ON a.raceId = b.raceId AND a.lap = b.lap AND a.driverId < b.driverId
  WHERE a.timed = a.lap AND b.timed = b.lap AND abs(a.at - b.at) <= 1000
), led AS (
  SELECT raceId, driver_a, driver_b, run, behind <> lag(behind) OVER (PARTITION BY raceId, driver_a, driver_b, run ORDER BY lap) AS changed
  FROM close WHERE behind <> 0
), changes AS (
  SELECT raceId, driver_a, driver_b, run, count(*) FILTER (changed) AS lead_changes FROM led GROUP BY ALL
)
SELECT c.raceId AS race_id, c.driver_a, c.driver_b, min(lap) AS first_lap, max(lap) AS last_lap, min(apart)::BIGINT AS closest_ms,
  coalesce(any_value(lead_changes), 0) AS lead_changes
FROM close c LEFT JOIN changes USING (raceId, driver_a, driver_b, run)
GROUP BY c.raceId, c.driver_a, c.driver_b, run HAVING count(*) >= 3
