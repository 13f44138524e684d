SELECT lower(trim(nationality)) AS nationality_key, count(*) AS drivers, count(DISTINCT nationality) AS spellings
FROM drivers GROUP BY 1
