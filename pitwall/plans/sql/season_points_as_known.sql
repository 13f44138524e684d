WITH v AS (SELECT DISTINCT resultId, raceId, driverId, coalesce(points, 0)::DOUBLE AS points, file_date FROM results WHERE file_date IS NOT NULL),
k AS (SELECT v.*, a.year AS season FROM v JOIN races a USING (raceId)),
days AS (
  SELECT DISTINCT k.season, k.driverId, later.file_date AS day FROM k JOIN v later ON later.resultId = k.resultId AND later.file_date >= k.file_date
), totals AS (
  SELECT d.season, d.driverId, d.day, coalesce(sum(k.points) FILTER (NOT EXISTS (
    SELECT 1 FROM v n WHERE n.resultId = k.resultId AND n.file_date > k.file_date AND n.file_date <= d.day)), 0) AS points
  FROM days d JOIN k ON k.season = d.season AND k.driverId = d.driverId AND k.file_date <= d.day
  GROUP BY ALL
), changes AS (
  SELECT * FROM totals WINDOW w AS (PARTITION BY season, driverId ORDER BY day)
  QUALIFY lag(day) OVER w IS NULL OR points <> lag(points) OVER w
)
SELECT season, driverId AS driver_id, day AS valid_from,
  (lead(day) OVER (PARTITION BY season, driverId ORDER BY day) - 1)::DATE AS valid_to, points
FROM changes
