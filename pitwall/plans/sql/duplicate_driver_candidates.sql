WITH k AS (
  SELECT driverId,
         lower(trim(regexp_replace(nfc_normalize(name.forename), '\s+', ' ', 'g'))) AS f,
         lower(trim(regexp_replace(nfc_normalize(name.surname), '\s+', ' ', 'g'))) AS s,
         CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob
  FROM drivers WHERE name IS NOT NULL AND name.forename IS NOT NULL AND name.surname IS NOT NULL)
SELECT a.driverId AS driver_a, b.driverId AS driver_b, a.f || ' ' || a.s AS name_key, coalesce(a.dob = b.dob, false) AS same_dob
FROM k a JOIN k b ON a.f = b.f AND a.s = b.s AND a.driverId < b.driverId
