-- Graduation and dropout shares of each high school (total cohorts of 2002 to 2006) beside the measures of its tract.
WITH boxes AS (
  SELECT substr(blockCode, 1, 11) AS census_tract,
         min(CASE WHEN NOT isnan(latitude) THEN latitude END) AS min_lat,
         max(CASE WHEN NOT isnan(latitude) THEN latitude END) AS max_lat,
         min(CASE WHEN NOT isnan(longitude) THEN longitude END) AS min_long,
         max(CASE WHEN NOT isnan(longitude) THEN longitude END) AS max_long
  FROM census_block GROUP BY 1
),
complaints AS (
  SELECT b.census_tract, count(*) AS n
  FROM (SELECT CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
               CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
               year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(cmplnt_fr_dt, '%m/%d/%Y') AS DATE) END) AS yr FROM crime) p
  JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long WHERE p.yr >= 2017 GROUP BY 1
),
evicted AS (
  SELECT b.census_tract, count(*) AS n
  FROM (SELECT CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
               CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude FROM evictions) p
  JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long GROUP BY 1
),
rates AS (
  SELECT c.*, 1000.0 * coalesce(k.n, 0) / c.totalpop AS complaints_per_1000, 1000.0 * coalesce(e.n, 0) / c.totalpop AS evictions_per_1000
  FROM census c JOIN boxes b ON b.census_tract = c.censustract
  LEFT JOIN complaints k ON k.census_tract = c.censustract LEFT JOIN evicted e ON e.census_tract = c.censustract
  WHERE c.totalpop > 0
),
cohorts AS (
  SELECT DISTINCT dbn, cohort, CASE WHEN regexp_full_match(total_cohort, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(total_cohort AS DOUBLE) END AS cohort_n,
         CASE WHEN regexp_full_match(total_grads_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(total_grads_n AS DOUBLE) END AS grads,
         CASE WHEN regexp_full_match(dropped_out_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(dropped_out_n AS DOUBLE) END AS dropped
  FROM grad_outcomes WHERE demographic = 'Total Cohort' AND cohort IN ('2002', '2003', '2004', '2005', '2006')
),
shares AS (
  SELECT dbn, sum(grads) / nullif(sum(cohort_n), 0) AS graduation_share, sum(dropped) / nullif(sum(cohort_n), 0) AS dropout_share
  FROM cohorts WHERE cohort_n IS NOT NULL AND grads IS NOT NULL AND dropped IS NOT NULL GROUP BY dbn
),
schools AS (
  SELECT dbn, school_name, lower(borough) AS borough,
         '36' || CASE lower(borough) WHEN 'bronx' THEN '005' WHEN 'brooklyn' THEN '047' WHEN 'manhattan' THEN '061'
                      WHEN 'queens' THEN '081' WHEN 'staten island' THEN '085' END
              || CASE WHEN regexp_full_match(census_tract, '[0-9]{1,6}') THEN lpad(census_tract, 6, '0') END AS census_tract
  FROM hs_info
)
SELECT s.dbn, s.school_name, s.borough, s.census_tract, h.graduation_share, h.dropout_share,
       CASE WHEN NOT isnan(c.childpoverty) THEN c.childpoverty END AS childpoverty, r.complaints_per_1000, r.evictions_per_1000
FROM schools s LEFT JOIN shares h USING (dbn) LEFT JOIN census c ON c.censustract = s.census_tract
LEFT JOIN rates r ON r.censustract = s.census_tract
