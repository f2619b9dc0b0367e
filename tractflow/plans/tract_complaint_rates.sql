-- Complaints from 2017 on per tract box and '<year> - <category>' label, and per 1,000 residents.
WITH boxes AS (
  SELECT substr(blockCode, 1, 11) AS census_tract,
         min(CASE WHEN NOT isnan(latitude) THEN latitude END) AS min_lat,
         max(CASE WHEN NOT isnan(latitude) THEN latitude END) AS max_lat,
         min(CASE WHEN NOT isnan(longitude) THEN longitude END) AS min_long,
         max(CASE WHEN NOT isnan(longitude) THEN longitude END) AS max_long
  FROM census_block GROUP BY 1
),
p AS (
  SELECT CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
         year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(cmplnt_fr_dt, '%m/%d/%Y') AS DATE) END) AS yr, NULLIF(law_cat_cd, '') AS category
  FROM crime
),
counts AS (
  SELECT b.census_tract, CAST(p.yr AS VARCHAR) || ' - ' || p.category AS year, count(*) AS n
  FROM p JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long
  WHERE p.yr >= 2017 GROUP BY ALL
)
SELECT n.census_tract, n.year, CAST(n.n AS BIGINT) AS annual_complaints_x_census_tract, c.totalpop,
       CASE WHEN c.totalpop > 0 THEN 1000.0 * n.n / c.totalpop END AS complaints_per_1000
FROM counts n JOIN census c ON c.censustract = n.census_tract
