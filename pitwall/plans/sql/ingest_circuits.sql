SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country AS race_country, lat AS latitude,
       lng AS longitude, alt AS altitude, 'The Ergast API' AS data_source
FROM circuits
