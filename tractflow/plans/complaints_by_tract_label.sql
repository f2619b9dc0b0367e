-- Complaints per tract and '<year> - <category>' label from 2017 on, from coordinates inside tract boxes.
WITH boxes AS (
  SELECT substr(blockCode, 1, 11) AS census_tract,
         min(CASE WHEN NOT isnan(latitude) THEN latitude END) AS min_lat,
         max(CASE WHEN NOT isnan(latitude) THEN latitude END) AS max_lat,
         min(CASE WHEN NOT isnan(longitude) THEN longitude END) AS min_long,
         max(CASE WHEN NOT isnan(longitude) THEN longitude END) AS max_long
  FROM census_block GROUP BY 1
),
p AS (
  SELECT latitude, longitude, CAST(yr AS VARCHAR) || ' - ' || category AS label,
         CAST(count(*) AS BIGINT) AS complaint_count
  FROM (SELECT CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
               CAST(year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(cmplnt_fr_dt, '%m/%d/%Y') END) AS INTEGER) AS yr, NULLIF(law_cat_cd, '') AS category FROM crime)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND yr >= 2017
  GROUP BY ALL
)
SELECT b.census_tract, p.label AS year,
       CAST(sum(p.complaint_count) AS BIGINT) AS annual_complaints_x_census_tract
FROM p JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long
GROUP BY ALL
