-- Base table, tract version: tract pivots left-joined by tract (NULL when the tract has none), graduation pivots joined by borough.
WITH t AS (
  SELECT censustract AS census_tract, lower(borough) AS borough,
         totalpop, men, women, hispanic, white, black, native, asian, citizen, income, incomeerr,
         incomepercap, incomepercaperr, poverty, childpoverty, professional, service, office,
         construction, production, drive, carpool, transit, walk, othertransp, workathome,
         meancommute, employed, privatework, publicwork, selfemployed, familywork, unemployment
  FROM census
  WHERE childpoverty IS NOT NULL AND NOT isnan(childpoverty)
),
etw AS (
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
),
ctw AS (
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
),
gw AS (
  WITH long AS (
  SELECT lower(h.borough) AS borough,
         CAST(CAST(g.cohort AS INTEGER) - 2006 AS INTEGER) AS relative_data_year,
         sum(CASE WHEN regexp_full_match(g.total_grads_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN TRY_CAST(g.total_grads_n AS DOUBLE) END) AS annual_grad_n,
         sum(CASE WHEN regexp_full_match(g.dropped_out_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN TRY_CAST(g.dropped_out_n AS DOUBLE) END) AS annual_dropped_out_n
  FROM grad_outcomes g LEFT JOIN hs_info h ON g.dbn = h.dbn
  WHERE g.total_grads_n <> 's' AND g.cohort <> '2006 Aug'
    AND h.borough IS NOT NULL AND h.borough <> ''
    AND regexp_full_match(g.cohort, '[+-]?[0-9]+')
    AND TRY_CAST(g.cohort AS INTEGER) BETWEEN 2002 AND 2006
  GROUP BY ALL
  )
  SELECT borough,
         coalesce(sum(annual_grad_n) FILTER (WHERE relative_data_year = -4), 0.0) AS annual_grad_n_m4,
         coalesce(sum(annual_grad_n) FILTER (WHERE relative_data_year = -3), 0.0) AS annual_grad_n_m3,
         coalesce(sum(annual_grad_n) FILTER (WHERE relative_data_year = -2), 0.0) AS annual_grad_n_m2,
         coalesce(sum(annual_grad_n) FILTER (WHERE relative_data_year = -1), 0.0) AS annual_grad_n_m1,
         coalesce(sum(annual_grad_n) FILTER (WHERE relative_data_year = 0), 0.0) AS annual_grad_n_0,
         coalesce(sum(annual_dropped_out_n) FILTER (WHERE relative_data_year = -4), 0.0) AS annual_dropped_out_n_m4,
         coalesce(sum(annual_dropped_out_n) FILTER (WHERE relative_data_year = -3), 0.0) AS annual_dropped_out_n_m3,
         coalesce(sum(annual_dropped_out_n) FILTER (WHERE relative_data_year = -2), 0.0) AS annual_dropped_out_n_m2,
         coalesce(sum(annual_dropped_out_n) FILTER (WHERE relative_data_year = -1), 0.0) AS annual_dropped_out_n_m1,
         coalesce(sum(annual_dropped_out_n) FILTER (WHERE relative_data_year = 0), 0.0) AS annual_dropped_out_n_0
  FROM long
  GROUP BY borough
)
SELECT t.borough, t.census_tract, t.totalpop, t.men, t.women, t.hispanic, t.white, t.black, t.native, t.asian, t.citizen, t.income, t.incomeerr, t.incomepercap, t.incomepercaperr, t.poverty, t.childpoverty, t.professional, t.service, t.office, t.construction, t.production, t.drive, t.carpool, t.transit, t.walk, t.othertransp, t.workathome, t.meancommute, t.employed, t.privatework, t.publicwork, t.selfemployed, t.familywork, t.unemployment,
       etw.annual_evictions_x_census_tract_2017, etw.annual_evictions_x_census_tract_2018, etw.annual_evictions_x_census_tract_2019, etw.annual_evictions_x_census_tract_2020, etw.annual_evictions_x_census_tract_2021, etw.annual_evictions_x_census_tract_2022, etw.annual_evictions_x_census_tract_2023,
       ctw.annual_complaints_x_census_tract_2017_FELONY, ctw.annual_complaints_x_census_tract_2017_MISDEMEANOR, ctw.annual_complaints_x_census_tract_2017_VIOLATION, ctw.annual_complaints_x_census_tract_2018_FELONY, ctw.annual_complaints_x_census_tract_2018_MISDEMEANOR, ctw.annual_complaints_x_census_tract_2018_VIOLATION, ctw.annual_complaints_x_census_tract_2019_FELONY, ctw.annual_complaints_x_census_tract_2019_MISDEMEANOR, ctw.annual_complaints_x_census_tract_2019_VIOLATION, ctw.annual_complaints_x_census_tract_2020_FELONY, ctw.annual_complaints_x_census_tract_2020_MISDEMEANOR, ctw.annual_complaints_x_census_tract_2020_VIOLATION, ctw.annual_complaints_x_census_tract_2021_FELONY, ctw.annual_complaints_x_census_tract_2021_MISDEMEANOR, ctw.annual_complaints_x_census_tract_2021_VIOLATION, ctw.annual_complaints_x_census_tract_2022_FELONY, ctw.annual_complaints_x_census_tract_2022_MISDEMEANOR, ctw.annual_complaints_x_census_tract_2022_VIOLATION,
       gw.annual_grad_n_m4, gw.annual_grad_n_m3, gw.annual_grad_n_m2, gw.annual_grad_n_m1, gw.annual_grad_n_0, gw.annual_dropped_out_n_m4, gw.annual_dropped_out_n_m3, gw.annual_dropped_out_n_m2, gw.annual_dropped_out_n_m1, gw.annual_dropped_out_n_0
FROM t LEFT JOIN etw ON t.census_tract = etw.census_tract
       LEFT JOIN ctw ON t.census_tract = ctw.census_tract
       JOIN gw ON t.borough = gw.borough
