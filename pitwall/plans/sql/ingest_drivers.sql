SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, name.forename || ' ' || name.surname AS name,
       CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob,
       nationality, 'The Ergast API' AS data_source
FROM drivers
