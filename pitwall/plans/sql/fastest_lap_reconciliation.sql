WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
r AS (SELECT resultId, raceId, driverId,
             CAST(CAST(regexp_extract(fastestLapTime, '^(\d+):', 1) AS BIGINT) * 60000
                  + CAST(regexp_extract(fastestLapTime, ':(\d\d)\.', 1) AS BIGINT) * 1000
                  + CAST(regexp_extract(fastestLapTime, '\.(\d{3})$', 1) AS BIGINT) AS INTEGER) AS reported_ms
      FROM v WHERE regexp_full_match(fastestLapTime, '(\d+):([0-5]\d)\.(\d{3})')),
b AS (SELECT raceId, driverId, min(milliseconds) AS timed_ms FROM lap_times WHERE milliseconds IS NOT NULL GROUP BY 1, 2)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, reported_ms, timed_ms, reported_ms - timed_ms AS difference_ms
FROM r JOIN b ON r.raceId = b.raceId AND r.driverId = b.driverId WHERE reported_ms <> timed_ms
