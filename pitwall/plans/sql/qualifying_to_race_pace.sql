WITH q AS (
  SELECT raceId, driverId, least(
    CASE WHEN regexp_full_match(q1, '(\d+):([0-5]\d)\.(\d{3})') THEN CAST(regexp_extract(q1, '^(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q1, ':(\d\d)\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(q1, '\.(\d{3})$', 1) AS BIGINT) END,
    CASE WHEN regexp_full_match(q2, '(\d+):([0-5]\d)\.(\d{3})') THEN CAST(regexp_extract(q2, '^(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q2, ':(\d\d)\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(q2, '\.(\d{3})$', 1) AS BIGINT) END,
    CASE WHEN regexp_full_match(q3, '(\d+):([0-5]\d)\.(\d{3})') THEN CAST(regexp_extract(q3, '^(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q3, ':(\d\d)\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(q3, '\.(\d{3})$', 1) AS BIGINT) END
  ) AS b FROM qualifying),
best AS (SELECT raceId, driverId, CAST(min(b) AS INTEGER) AS qualifying_ms FROM q WHERE b IS NOT NULL GROUP BY 1, 2),
race AS (SELECT raceId, driverId, median(milliseconds)::DOUBLE AS race_median_ms
         FROM (SELECT DISTINCT * FROM lap_times) WHERE milliseconds IS NOT NULL GROUP BY 1, 2)
SELECT best.raceId AS race_id, best.driverId AS driver_id, qualifying_ms, race_median_ms, race_median_ms / qualifying_ms AS race_to_qualifying
FROM best JOIN race ON best.raceId = race.raceId AND best.driverId = race.driverId
