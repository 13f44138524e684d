SELECT raceId AS race_id, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_full_match(time, '\d{2}:\d{2}:\d{2}') THEN try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
       'The Ergast API' AS data_source, year AS race_year
FROM races
