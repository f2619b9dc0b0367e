-- Complaints from 2017 on per tract box and offense, against the number expected from both totals.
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
         upper(trim(ofns_desc)) AS offense,
         year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(cmplnt_fr_dt, '%m/%d/%Y') END) AS yr
  FROM crime
),
counts AS (
  SELECT b.census_tract, p.offense, count(*) AS n
  FROM p JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long
  WHERE p.yr >= 2017 AND p.offense NOT IN ('', '(NULL)') GROUP BY ALL
),
expected AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY census_tract) AS DOUBLE) * sum(n) OVER (PARTITION BY offense) / sum(n) OVER () AS expected
  FROM counts
),
scored AS (SELECT *, (n - expected) / sqrt(expected) AS excess FROM expected)
SELECT census_tract, offense, CAST(n AS BIGINT) AS complaints, expected, excess,
       CAST(row_number() OVER (PARTITION BY census_tract ORDER BY excess DESC, offense) AS INTEGER) AS excess_rank
FROM scored
