SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) AS rn,
         count(DISTINCT file_date) OVER (PARTITION BY resultId) AS versions
  FROM results) WHERE rn = 1
