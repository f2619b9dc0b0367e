-- Tract complaint counts pivoted to one column per listed '<year> - <category>' label; missing cells are 0.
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
),
long AS (
  SELECT b.census_tract, p.label, sum(p.complaint_count) AS n
  FROM p JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long
  GROUP BY ALL
)
SELECT census_tract,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2017 - FELONY'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2017_FELONY,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2017 - MISDEMEANOR'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2017_MISDEMEANOR,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2017 - VIOLATION'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2017_VIOLATION,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2018 - FELONY'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2018_FELONY,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2018 - MISDEMEANOR'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2018_MISDEMEANOR,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2018 - VIOLATION'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2018_VIOLATION,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2019 - FELONY'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2019_FELONY,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2019 - MISDEMEANOR'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2019_MISDEMEANOR,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2019 - VIOLATION'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2019_VIOLATION,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2020 - FELONY'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2020_FELONY,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2020 - MISDEMEANOR'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2020_MISDEMEANOR,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2020 - VIOLATION'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2020_VIOLATION,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2021 - FELONY'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2021_FELONY,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2021 - MISDEMEANOR'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2021_MISDEMEANOR,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2021 - VIOLATION'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2021_VIOLATION,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2022 - FELONY'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2022_FELONY,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2022 - MISDEMEANOR'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2022_MISDEMEANOR,
       CAST(coalesce(sum(n) FILTER (WHERE label = '2022 - VIOLATION'), 0) AS BIGINT) AS annual_complaints_x_census_tract_2022_VIOLATION
FROM long
WHERE label IN ('2017 - FELONY', '2017 - MISDEMEANOR', '2017 - VIOLATION', '2018 - FELONY', '2018 - MISDEMEANOR', '2018 - VIOLATION', '2019 - FELONY', '2019 - MISDEMEANOR', '2019 - VIOLATION', '2020 - FELONY', '2020 - MISDEMEANOR', '2020 - VIOLATION', '2021 - FELONY', '2021 - MISDEMEANOR', '2021 - VIOLATION', '2022 - FELONY', '2022 - MISDEMEANOR', '2022 - VIOLATION')
GROUP BY census_tract
