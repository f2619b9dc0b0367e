-- Every census tract with its all-years eviction count inside its box (NULL when none).
WITH boxes AS (
  SELECT substr(blockCode, 1, 11) AS census_tract,
         min(CASE WHEN NOT isnan(latitude) THEN latitude END) AS min_lat,
         max(CASE WHEN NOT isnan(latitude) THEN latitude END) AS max_lat,
         min(CASE WHEN NOT isnan(longitude) THEN longitude END) AS min_long,
         max(CASE WHEN NOT isnan(longitude) THEN longitude END) AS max_long
  FROM census_block GROUP BY 1
),
p AS (
  SELECT latitude, longitude, CAST(count(*) AS BIGINT) AS eviction_count
  FROM (SELECT CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude FROM evictions)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL
),
totals AS (
  SELECT b.census_tract, CAST(sum(p.eviction_count) AS BIGINT) AS eviction_count_x_lat_long
  FROM p JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long
  GROUP BY 1
)
SELECT c.censustract, c.borough, c.totalpop, c.men, c.women, c.hispanic, c.white, c.black,
       c.native, c.asian, c.citizen, c.income, c.poverty, c.childpoverty, c.professional,
       c.service, c.office, c.construction, c.production, c.drive, c.carpool, c.transit, c.walk,
       c.othertransp, c.workathome, c.meancommute, c.employed, c.privatework, c.publicwork,
       c.selfemployed, c.familywork, c.unemployment,
       t.census_tract AS blockCode, t.eviction_count_x_lat_long
FROM census c LEFT JOIN totals t ON c.censustract = t.census_tract
ORDER BY c.censustract
