-- Bounding box and point count of every tract prefix of the block codes, largest count first.
SELECT substr(blockCode, 1, 11) AS census_tract, CAST(count(*) AS BIGINT) AS point_count,
       min(CASE WHEN NOT isnan(latitude) THEN latitude END) AS min_lat,
       max(CASE WHEN NOT isnan(latitude) THEN latitude END) AS max_lat,
       min(CASE WHEN NOT isnan(longitude) THEN longitude END) AS min_long,
       max(CASE WHEN NOT isnan(longitude) THEN longitude END) AS max_long
FROM census_block
GROUP BY 1
ORDER BY point_count DESC
