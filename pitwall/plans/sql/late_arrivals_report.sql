WITH r AS (SELECT raceId, year, date FROM races WHERE date IS NOT NULL),
d AS (
  SELECT 'results' AS feed, r.year AS season, CAST(x.file_date - r.date AS INTEGER) AS delay FROM results x JOIN r ON x.raceId = r.raceId
  UNION ALL SELECT 'qualifying', r.year, CAST(x.file_date - r.date AS INTEGER) FROM qualifying x JOIN r ON x.raceId = r.raceId
  UNION ALL SELECT 'lap_times', r.year, CAST(x.file_date - r.date AS INTEGER) FROM lap_times x JOIN r ON x.raceId = r.raceId)
SELECT feed, season, count(*) AS late_rows, max(delay) AS max_delay_days FROM d WHERE delay > 7 GROUP BY 1, 2
