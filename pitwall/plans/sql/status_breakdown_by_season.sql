WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
c AS (SELECT r.year AS season, v.statusId AS status_id, count(*) AS entries FROM v JOIN races r ON v.raceId = r.raceId GROUP BY 1, 2)
SELECT season, status_id, entries, entries::DOUBLE / sum(entries) OVER (PARTITION BY season) AS share FROM c
