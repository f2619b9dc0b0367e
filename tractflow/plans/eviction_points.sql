-- Distinct parsed eviction coordinates with the number of evictions at each.
SELECT latitude, longitude, CAST(count(*) AS BIGINT) AS eviction_count
FROM (SELECT CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude FROM evictions)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
