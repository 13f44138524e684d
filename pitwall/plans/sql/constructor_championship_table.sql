WITH v AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
t AS (SELECT r.year AS season, v.constructorId AS constructor_id, sum(coalesce(points::DOUBLE, 0)) AS points,
             count(*) FILTER (WHERE position = 1) AS wins, count(*) AS entries
      FROM v JOIN races r ON v.raceId = r.raceId GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY points DESC, wins DESC) AS INTEGER) AS standing FROM t
