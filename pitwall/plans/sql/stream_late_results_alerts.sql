SELECT x.resultId AS result_id, x.raceId AS race_id, x.file_date, CAST(x.file_date - r.date AS INTEGER) AS delay_days
FROM results x JOIN races r ON x.raceId = r.raceId
WHERE r.date IS NOT NULL AND x.file_date - r.date > 7
