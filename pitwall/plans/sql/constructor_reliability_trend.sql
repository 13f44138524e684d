WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
p AS (SELECT v.constructorId AS constructor_id, r.year AS season, count(*) AS entries,
             avg(CASE WHEN position IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS classified_share
      FROM v JOIN races r ON v.raceId = r.raceId GROUP BY 1, 2)
SELECT *, classified_share - lag(classified_share) OVER (PARTITION BY constructor_id ORDER BY season) AS change FROM p
