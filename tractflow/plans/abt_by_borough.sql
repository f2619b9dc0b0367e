-- Base table, borough version: each labelled tract with the wide borough eviction, complaint and graduation pivots.
WITH t AS (
  SELECT censustract AS census_tract, lower(borough) AS borough,
         totalpop, men, women, hispanic, white, black, native, asian, citizen, income, incomeerr,
         incomepercap, incomepercaperr, poverty, childpoverty, professional, service, office,
         construction, production, drive, carpool, transit, walk, othertransp, workathome,
         meancommute, employed, privatework, publicwork, selfemployed, familywork, unemployment
  FROM census
  WHERE childpoverty IS NOT NULL AND NOT isnan(childpoverty)
),
ew AS (
  WITH dated AS (
    SELECT NULLIF(lower(borough), '') AS borough,
           CAST(year(CASE WHEN regexp_full_match(executed_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                          THEN try_strptime(executed_date, '%m/%d/%Y') END) AS INTEGER) - 2022 AS r
    FROM evictions
  )
  SELECT borough,
         CAST(count(*) FILTER (WHERE r = -4) AS BIGINT) AS annual_evictions_x_borough_m4,
         CAST(count(*) FILTER (WHERE r = -3) AS BIGINT) AS annual_evictions_x_borough_m3,
         CAST(count(*) FILTER (WHERE r = -2) AS BIGINT) AS annual_evictions_x_borough_m2,
         CAST(count(*) FILTER (WHERE r = -1) AS BIGINT) AS annual_evictions_x_borough_m1,
         CAST(count(*) FILTER (WHERE r = 0) AS BIGINT) AS annual_evictions_x_borough_0
  FROM dated
  WHERE borough IS NOT NULL AND r BETWEEN -4 AND 0
  GROUP BY borough
),
cw AS (
  WITH labelled AS (
    SELECT NULLIF(lower(borough), '') AS borough,
           CAST(CAST(year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(cmplnt_fr_dt, '%m/%d/%Y') END) AS INTEGER) AS VARCHAR) || ' - ' || NULLIF(law_cat_cd, '') AS label
    FROM crime
  )
  SELECT borough,
         CAST(count(*) FILTER (WHERE label = '2017 - FELONY') AS BIGINT) AS annual_complaint_counts_2017_FELONY,
         CAST(count(*) FILTER (WHERE label = '2017 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2017_MISDEMEANOR,
         CAST(count(*) FILTER (WHERE label = '2017 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2017_VIOLATION,
         CAST(count(*) FILTER (WHERE label = '2018 - FELONY') AS BIGINT) AS annual_complaint_counts_2018_FELONY,
         CAST(count(*) FILTER (WHERE label = '2018 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2018_MISDEMEANOR,
         CAST(count(*) FILTER (WHERE label = '2018 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2018_VIOLATION,
         CAST(count(*) FILTER (WHERE label = '2019 - FELONY') AS BIGINT) AS annual_complaint_counts_2019_FELONY,
         CAST(count(*) FILTER (WHERE label = '2019 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2019_MISDEMEANOR,
         CAST(count(*) FILTER (WHERE label = '2019 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2019_VIOLATION,
         CAST(count(*) FILTER (WHERE label = '2020 - FELONY') AS BIGINT) AS annual_complaint_counts_2020_FELONY,
         CAST(count(*) FILTER (WHERE label = '2020 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2020_MISDEMEANOR,
         CAST(count(*) FILTER (WHERE label = '2020 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2020_VIOLATION,
         CAST(count(*) FILTER (WHERE label = '2021 - FELONY') AS BIGINT) AS annual_complaint_counts_2021_FELONY,
         CAST(count(*) FILTER (WHERE label = '2021 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2021_MISDEMEANOR,
         CAST(count(*) FILTER (WHERE label = '2021 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2021_VIOLATION,
         CAST(count(*) FILTER (WHERE label = '2022 - FELONY') AS BIGINT) AS annual_complaint_counts_2022_FELONY,
         CAST(count(*) FILTER (WHERE label = '2022 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2022_MISDEMEANOR,
         CAST(count(*) FILTER (WHERE label = '2022 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2022_VIOLATION
  FROM labelled
  WHERE borough IS NOT NULL AND label IN ('2017 - FELONY', '2017 - MISDEMEANOR', '2017 - VIOLATION', '2018 - FELONY', '2018 - MISDEMEANOR', '2018 - VIOLATION', '2019 - FELONY', '2019 - MISDEMEANOR', '2019 - VIOLATION', '2020 - FELONY', '2020 - MISDEMEANOR', '2020 - VIOLATION', '2021 - FELONY', '2021 - MISDEMEANOR', '2021 - VIOLATION', '2022 - FELONY', '2022 - MISDEMEANOR', '2022 - VIOLATION')
  GROUP BY borough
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
       ew.annual_evictions_x_borough_m4, ew.annual_evictions_x_borough_m3, ew.annual_evictions_x_borough_m2, ew.annual_evictions_x_borough_m1, ew.annual_evictions_x_borough_0,
       cw.annual_complaint_counts_2017_FELONY, cw.annual_complaint_counts_2017_MISDEMEANOR, cw.annual_complaint_counts_2017_VIOLATION, cw.annual_complaint_counts_2018_FELONY, cw.annual_complaint_counts_2018_MISDEMEANOR, cw.annual_complaint_counts_2018_VIOLATION, cw.annual_complaint_counts_2019_FELONY, cw.annual_complaint_counts_2019_MISDEMEANOR, cw.annual_complaint_counts_2019_VIOLATION, cw.annual_complaint_counts_2020_FELONY, cw.annual_complaint_counts_2020_MISDEMEANOR, cw.annual_complaint_counts_2020_VIOLATION, cw.annual_complaint_counts_2021_FELONY, cw.annual_complaint_counts_2021_MISDEMEANOR, cw.annual_complaint_counts_2021_VIOLATION, cw.annual_complaint_counts_2022_FELONY, cw.annual_complaint_counts_2022_MISDEMEANOR, cw.annual_complaint_counts_2022_VIOLATION,
       gw.annual_grad_n_m4, gw.annual_grad_n_m3, gw.annual_grad_n_m2, gw.annual_grad_n_m1, gw.annual_grad_n_0, gw.annual_dropped_out_n_m4, gw.annual_dropped_out_n_m3, gw.annual_dropped_out_n_m2, gw.annual_dropped_out_n_m1, gw.annual_dropped_out_n_0
FROM t JOIN ew ON t.borough = ew.borough JOIN cw ON t.borough = cw.borough JOIN gw ON t.borough = gw.borough
