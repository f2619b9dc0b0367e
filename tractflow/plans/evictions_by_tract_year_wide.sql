-- Tract eviction counts pivoted to one column per year 2017 to 2023; missing cells are 0.
WITH boxes AS (
  SELECT substr(blockCode, 1, 11) AS census_tract,
         min(CASE WHEN NOT isnan(latitude) THEN latitude END) AS min_lat,
         max(CASE WHEN NOT isnan(latitude) THEN latitude END) AS max_lat,
         min(CASE WHEN NOT isnan(longitude) THEN longitude END) AS min_long,
         max(CASE WHEN NOT isnan(longitude) THEN longitude END) AS max_long
  FROM census_block GROUP BY 1
),
p AS (
  SELECT latitude, longitude, yr, CAST(count(*) AS BIGINT) AS eviction_count
  FROM (SELECT CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
               CAST(year(CASE WHEN regexp_full_match(executed_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(executed_date, '%m/%d/%Y') END) AS INTEGER) AS yr FROM evictions)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND yr IS NOT NULL
  GROUP BY ALL
),
long AS (
  SELECT b.census_tract, p.yr AS year, sum(p.eviction_count) AS n
  FROM p JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long
  GROUP BY ALL
)
SELECT census_tract,
       CAST(coalesce(sum(n) FILTER (WHERE year = 2017), 0) AS BIGINT) AS annual_evictions_x_census_tract_2017,
       CAST(coalesce(sum(n) FILTER (WHERE year = 2018), 0) AS BIGINT) AS annual_evictions_x_census_tract_2018,
       CAST(coalesce(sum(n) FILTER (WHERE year = 2019), 0) AS BIGINT) AS annual_evictions_x_census_tract_2019,
       CAST(coalesce(sum(n) FILTER (WHERE year = 2020), 0) AS BIGINT) AS annual_evictions_x_census_tract_2020,
       CAST(coalesce(sum(n) FILTER (WHERE year = 2021), 0) AS BIGINT) AS annual_evictions_x_census_tract_2021,
       CAST(coalesce(sum(n) FILTER (WHERE year = 2022), 0) AS BIGINT) AS annual_evictions_x_census_tract_2022,
       CAST(coalesce(sum(n) FILTER (WHERE year = 2023), 0) AS BIGINT) AS annual_evictions_x_census_tract_2023
FROM long
WHERE year BETWEEN 2017 AND 2023
GROUP BY census_tract
