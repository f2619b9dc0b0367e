-- Correlation of each census measure with complaints (from 2017 on) and evictions per 1,000 residents, over inhabited tracts with a box.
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
long AS (
  SELECT u.measure, i.indicator, CASE WHEN NOT isnan(u.value) THEN u.value END AS x,
         CASE i.indicator WHEN 'complaints_per_1000' THEN r.complaints_per_1000 ELSE r.evictions_per_1000 END AS y
  FROM rates r,
       (VALUES ('complaints_per_1000'), ('evictions_per_1000')) i(indicator),
       LATERAL (SELECT unnest(['totalpop', 'men', 'women', 'hispanic', 'white', 'black', 'native', 'asian', 'citizen', 'income', 'incomeerr', 'incomepercap', 'incomepercaperr', 'poverty', 'childpoverty', 'professional', 'service', 'office', 'construction', 'production', 'drive', 'carpool', 'transit', 'walk', 'othertransp', 'workathome', 'meancommute', 'employed', 'privatework', 'publicwork', 'selfemployed', 'familywork', 'unemployment']) AS measure,
                       unnest([CAST(r.totalpop AS DOUBLE), CAST(r.men AS DOUBLE), CAST(r.women AS DOUBLE), CAST(r.hispanic AS DOUBLE), CAST(r.white AS DOUBLE), CAST(r.black AS DOUBLE), CAST(r.native AS DOUBLE), CAST(r.asian AS DOUBLE), CAST(r.citizen AS DOUBLE), CAST(r.income AS DOUBLE), CAST(r.incomeerr AS DOUBLE), CAST(r.incomepercap AS DOUBLE), CAST(r.incomepercaperr AS DOUBLE), CAST(r.poverty AS DOUBLE), CAST(r.childpoverty AS DOUBLE), CAST(r.professional AS DOUBLE), CAST(r.service AS DOUBLE), CAST(r.office AS DOUBLE), CAST(r.construction AS DOUBLE), CAST(r.production AS DOUBLE), CAST(r.drive AS DOUBLE), CAST(r.carpool AS DOUBLE), CAST(r.transit AS DOUBLE), CAST(r.walk AS DOUBLE), CAST(r.othertransp AS DOUBLE), CAST(r.workathome AS DOUBLE), CAST(r.meancommute AS DOUBLE), CAST(r.employed AS DOUBLE), CAST(r.privatework AS DOUBLE), CAST(r.publicwork AS DOUBLE), CAST(r.selfemployed AS DOUBLE), CAST(r.familywork AS DOUBLE), CAST(r.unemployment AS DOUBLE)]) AS value) u
)
SELECT measure, indicator, CAST(count(x) AS BIGINT) AS tracts,
       CASE WHEN min(x) < max(x) AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL) THEN corr(y, x) END AS correlation
FROM long GROUP BY measure, indicator
