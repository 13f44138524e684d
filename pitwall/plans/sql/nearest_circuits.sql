WITH c AS (SELECT circuitId, radians(lat) AS p, radians(lng) AS l FROM circuits WHERE lat IS NOT NULL AND lng IS NOT NULL),
d AS (SELECT a.circuitId AS circuit_id, b.circuitId AS neighbour_id,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.p - a.p) / 2), 2) + cos(a.p) * cos(b.p) * pow(sin((b.l - a.l) / 2), 2)))) AS distance_km
      FROM c a JOIN c b ON a.circuitId <> b.circuitId),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY circuit_id ORDER BY distance_km, neighbour_id) AS INTEGER) AS rank FROM d)
SELECT circuit_id, neighbour_id, rank, distance_km FROM r WHERE rank <= 3
