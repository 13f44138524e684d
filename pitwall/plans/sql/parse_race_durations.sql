WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
p AS (
  SELECT resultId, raceId, milliseconds,
    CASE WHEN regexp_full_match(time, '(\d+):([0-5]\d):([0-5]\d)\.(\d{3})') THEN 'total'
         WHEN regexp_full_match(time, '\+(\d+)\.(\d{3})') OR regexp_full_match(time, '\+(\d+):([0-5]\d)\.(\d{3})') THEN 'gap' END AS kind,
    CASE WHEN regexp_full_match(time, '(\d+):([0-5]\d):([0-5]\d)\.(\d{3})') THEN
           CAST(regexp_extract(time, '^(\d+):', 1) AS BIGINT) * 3600000 + CAST(regexp_extract(time, '^\d+:(\d\d):', 1) AS BIGINT) * 60000
           + CAST(regexp_extract(time, ':(\d\d)\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(time, '\.(\d{3})$', 1) AS BIGINT)
         WHEN regexp_full_match(time, '\+(\d+)\.(\d{3})') THEN
           CAST(regexp_extract(time, '^\+(\d+)\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(time, '\.(\d{3})$', 1) AS BIGINT)
         WHEN regexp_full_match(time, '\+(\d+):([0-5]\d)\.(\d{3})') THEN
           CAST(regexp_extract(time, '^\+(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(time, ':(\d\d)\.', 1) AS BIGINT) * 1000
           + CAST(regexp_extract(time, '\.(\d{3})$', 1) AS BIGINT) END AS parsed_ms
  FROM v),
t AS (SELECT raceId, count(*) AS n, max(parsed_ms) AS total FROM p WHERE kind = 'total' GROUP BY raceId),
o AS (SELECT p.*, CASE WHEN kind = 'total' THEN parsed_ms WHEN t.n = 1 THEN t.total + parsed_ms END AS race_ms
      FROM p LEFT JOIN t ON p.raceId = t.raceId WHERE kind IS NOT NULL)
SELECT resultId AS result_id, raceId AS race_id, kind, parsed_ms, race_ms, coalesce(race_ms = milliseconds, false) AS consistent FROM o
