-- Every incident coordinate with the tract of the nearest block coordinate, among the tracts whose boxes hold it or else all.
WITH texts AS (
  SELECT latitude, longitude, 1 AS complaints, 0 AS evictions FROM crime
  UNION ALL SELECT latitude, longitude, 0, 1 FROM evictions
),
numbers AS (
  SELECT CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
         complaints, evictions
  FROM texts
),
points AS (
  SELECT latitude, longitude, CAST(sum(complaints) AS BIGINT) AS complaints, CAST(sum(evictions) AS BIGINT) AS evictions
  FROM numbers WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2
),
blocks AS (
  SELECT DISTINCT substr(blockCode, 1, 11) AS census_tract, latitude AS lat, longitude AS lon
  FROM census_block WHERE NOT isnan(latitude) AND NOT isnan(longitude)
),
boxes AS (
  SELECT census_tract, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_long, max(lon) AS max_long FROM blocks GROUP BY 1
),
held AS (
  SELECT p.latitude, p.longitude, b.census_tract FROM points p JOIN boxes b
  ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long
),
counted AS (
  SELECT p.*, CAST(count(h.census_tract) AS INTEGER) AS boxes FROM points p LEFT JOIN held h USING (latitude, longitude) GROUP BY ALL
),
candidates AS (
  SELECT * FROM held
  UNION ALL SELECT c.latitude, c.longitude, b.census_tract FROM counted c CROSS JOIN boxes b WHERE c.boxes = 0
),
distances AS (
  SELECT c.latitude, c.longitude, census_tract,
         min(2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - c.latitude) / 2), 2)
             + cos(radians(c.latitude)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - c.longitude) / 2), 2))))) AS distance
  FROM candidates c JOIN blocks b USING (census_tract) GROUP BY ALL
),
nearest AS (SELECT latitude, longitude, min(distance) AS distance_m FROM distances GROUP BY ALL)
SELECT latitude, longitude, min(d.census_tract) AS census_tract, c.boxes, n.distance_m, c.complaints, c.evictions
FROM counted c JOIN nearest n USING (latitude, longitude) JOIN distances d USING (latitude, longitude)
WHERE d.distance <= n.distance_m + 0.001
GROUP BY ALL
