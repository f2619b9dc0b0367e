-- Population variance of each encoded feature (NULL/NaN skipped) and whether it exceeds 0.025.
WITH e AS (
  SELECT borough, yr - 2022 AS relative_data_year, CAST(count(*) AS BIGINT) AS annual_evictions_x_borough
  FROM (SELECT NULLIF(lower(borough), '') AS borough, CAST(year(CASE WHEN regexp_full_match(executed_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(executed_date, '%m/%d/%Y') END) AS INTEGER) AS yr FROM evictions)
  WHERE yr BETWEEN 2018 AND 2022
  GROUP BY ALL
),
k AS (
  SELECT borough, yr - 2021 AS relative_data_year, complaint_type,
         CAST(count(*) AS BIGINT) AS annual_complaint_counts
  FROM (SELECT NULLIF(lower(borough), '') AS borough, NULLIF(law_cat_cd, '') AS complaint_type,
               CAST(year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(cmplnt_fr_dt, '%m/%d/%Y') END) AS INTEGER) AS yr
        FROM crime)
  WHERE yr BETWEEN 2017 AND 2021
  GROUP BY ALL
),
g AS (
  SELECT lower(h.borough) AS borough, CAST(g.cohort AS INTEGER) - 2006 AS relative_data_year,
         sum(CASE WHEN regexp_full_match(g.total_grads_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(g.total_grads_n AS DOUBLE) END) AS annual_grad_n,
         sum(CASE WHEN regexp_full_match(g.dropped_out_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(g.dropped_out_n AS DOUBLE) END) AS annual_dropped_out_n
  FROM grad_outcomes g LEFT JOIN hs_info h ON g.dbn = h.dbn
  WHERE g.total_grads_n <> 's' AND g.cohort <> '2006 Aug'
    AND h.borough IS NOT NULL AND h.borough <> ''
    AND regexp_full_match(g.cohort, '[+-]?[0-9]+')
    AND TRY_CAST(g.cohort AS INTEGER) BETWEEN 2002 AND 2006
  GROUP BY ALL
),
facts AS (
  SELECT e.borough, CAST(e.relative_data_year AS INTEGER) AS relative_data_year,
         e.annual_evictions_x_borough, k.complaint_type, k.annual_complaint_counts,
         g.annual_grad_n, g.annual_dropped_out_n
  FROM e JOIN k ON e.borough = k.borough AND e.relative_data_year = k.relative_data_year
         JOIN g ON e.borough = g.borough AND e.relative_data_year = g.relative_data_year
),
t AS (
  SELECT censustract AS census_tract, lower(borough) AS borough, totalpop, men, women, hispanic, white, black, native, asian, citizen, income, incomeerr, incomepercap, incomepercaperr, poverty, childpoverty, professional, service, office, construction, production, drive, carpool, transit, walk, othertransp, workathome, meancommute, employed, privatework, publicwork, selfemployed, familywork, unemployment
  FROM census
  WHERE childpoverty IS NOT NULL AND NOT isnan(childpoverty)
),
abt AS (
SELECT f.borough, f.relative_data_year, f.annual_evictions_x_borough, f.complaint_type,
       f.annual_complaint_counts, f.annual_grad_n, f.annual_dropped_out_n,
       t.totalpop, t.men, t.women, t.hispanic, t.white, t.black, t.native, t.asian, t.citizen, t.income, t.incomeerr, t.incomepercap, t.incomepercaperr, t.poverty, t.childpoverty, t.professional, t.service, t.office, t.construction, t.production, t.drive, t.carpool, t.transit, t.walk, t.othertransp, t.workathome, t.meancommute, t.employed, t.privatework, t.publicwork, t.selfemployed, t.familywork, t.unemployment
FROM t JOIN facts f ON t.borough = f.borough
),
enc AS (
SELECT CAST(borough = 'bronx' AS DOUBLE) AS borough_bronx,
       CAST(borough = 'brooklyn' AS DOUBLE) AS borough_brooklyn,
       CAST(borough = 'manhattan' AS DOUBLE) AS borough_manhattan,
       CAST(borough = 'queens' AS DOUBLE) AS borough_queens,
       CAST(borough = 'staten island' AS DOUBLE) AS borough_staten_island,
       CAST(relative_data_year = -4 AS DOUBLE) AS relative_data_year_m4,
       CAST(relative_data_year = -3 AS DOUBLE) AS relative_data_year_m3,
       CAST(relative_data_year = -2 AS DOUBLE) AS relative_data_year_m2,
       CAST(relative_data_year = -1 AS DOUBLE) AS relative_data_year_m1,
       CAST(relative_data_year = 0 AS DOUBLE) AS relative_data_year_0,
       CAST(complaint_type = 'FELONY' AS DOUBLE) AS complaint_type_FELONY,
       CAST(complaint_type = 'MISDEMEANOR' AS DOUBLE) AS complaint_type_MISDEMEANOR,
       CAST(complaint_type = 'VIOLATION' AS DOUBLE) AS complaint_type_VIOLATION,
       annual_evictions_x_borough, annual_complaint_counts, annual_grad_n, annual_dropped_out_n, totalpop, men, women, hispanic, white, black, native, asian, citizen, income, incomeerr, incomepercap, incomepercaperr, poverty, childpoverty, professional, service, office, construction, production, drive, carpool, transit, walk, othertransp, workathome, meancommute, employed, privatework, publicwork, selfemployed, familywork, unemployment
FROM abt
)
SELECT 'borough_bronx' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(borough_bronx AS DOUBLE)) THEN CAST(borough_bronx AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(borough_bronx AS DOUBLE)) THEN CAST(borough_bronx AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'borough_brooklyn' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(borough_brooklyn AS DOUBLE)) THEN CAST(borough_brooklyn AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(borough_brooklyn AS DOUBLE)) THEN CAST(borough_brooklyn AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'borough_manhattan' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(borough_manhattan AS DOUBLE)) THEN CAST(borough_manhattan AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(borough_manhattan AS DOUBLE)) THEN CAST(borough_manhattan AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'borough_queens' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(borough_queens AS DOUBLE)) THEN CAST(borough_queens AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(borough_queens AS DOUBLE)) THEN CAST(borough_queens AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'borough_staten_island' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(borough_staten_island AS DOUBLE)) THEN CAST(borough_staten_island AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(borough_staten_island AS DOUBLE)) THEN CAST(borough_staten_island AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'relative_data_year_m4' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_m4 AS DOUBLE)) THEN CAST(relative_data_year_m4 AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_m4 AS DOUBLE)) THEN CAST(relative_data_year_m4 AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'relative_data_year_m3' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_m3 AS DOUBLE)) THEN CAST(relative_data_year_m3 AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_m3 AS DOUBLE)) THEN CAST(relative_data_year_m3 AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'relative_data_year_m2' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_m2 AS DOUBLE)) THEN CAST(relative_data_year_m2 AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_m2 AS DOUBLE)) THEN CAST(relative_data_year_m2 AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'relative_data_year_m1' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_m1 AS DOUBLE)) THEN CAST(relative_data_year_m1 AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_m1 AS DOUBLE)) THEN CAST(relative_data_year_m1 AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'relative_data_year_0' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_0 AS DOUBLE)) THEN CAST(relative_data_year_0 AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(relative_data_year_0 AS DOUBLE)) THEN CAST(relative_data_year_0 AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'complaint_type_FELONY' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(complaint_type_FELONY AS DOUBLE)) THEN CAST(complaint_type_FELONY AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(complaint_type_FELONY AS DOUBLE)) THEN CAST(complaint_type_FELONY AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'complaint_type_MISDEMEANOR' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(complaint_type_MISDEMEANOR AS DOUBLE)) THEN CAST(complaint_type_MISDEMEANOR AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(complaint_type_MISDEMEANOR AS DOUBLE)) THEN CAST(complaint_type_MISDEMEANOR AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'complaint_type_VIOLATION' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(complaint_type_VIOLATION AS DOUBLE)) THEN CAST(complaint_type_VIOLATION AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(complaint_type_VIOLATION AS DOUBLE)) THEN CAST(complaint_type_VIOLATION AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'annual_evictions_x_borough' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(annual_evictions_x_borough AS DOUBLE)) THEN CAST(annual_evictions_x_borough AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(annual_evictions_x_borough AS DOUBLE)) THEN CAST(annual_evictions_x_borough AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'annual_complaint_counts' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(annual_complaint_counts AS DOUBLE)) THEN CAST(annual_complaint_counts AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(annual_complaint_counts AS DOUBLE)) THEN CAST(annual_complaint_counts AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'annual_grad_n' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(annual_grad_n AS DOUBLE)) THEN CAST(annual_grad_n AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(annual_grad_n AS DOUBLE)) THEN CAST(annual_grad_n AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'annual_dropped_out_n' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(annual_dropped_out_n AS DOUBLE)) THEN CAST(annual_dropped_out_n AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(annual_dropped_out_n AS DOUBLE)) THEN CAST(annual_dropped_out_n AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'totalpop' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(totalpop AS DOUBLE)) THEN CAST(totalpop AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(totalpop AS DOUBLE)) THEN CAST(totalpop AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'men' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(men AS DOUBLE)) THEN CAST(men AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(men AS DOUBLE)) THEN CAST(men AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'women' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(women AS DOUBLE)) THEN CAST(women AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(women AS DOUBLE)) THEN CAST(women AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'hispanic' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(hispanic AS DOUBLE)) THEN CAST(hispanic AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(hispanic AS DOUBLE)) THEN CAST(hispanic AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'white' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(white AS DOUBLE)) THEN CAST(white AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(white AS DOUBLE)) THEN CAST(white AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'black' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(black AS DOUBLE)) THEN CAST(black AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(black AS DOUBLE)) THEN CAST(black AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'native' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(native AS DOUBLE)) THEN CAST(native AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(native AS DOUBLE)) THEN CAST(native AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'asian' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(asian AS DOUBLE)) THEN CAST(asian AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(asian AS DOUBLE)) THEN CAST(asian AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'citizen' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(citizen AS DOUBLE)) THEN CAST(citizen AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(citizen AS DOUBLE)) THEN CAST(citizen AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'income' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(income AS DOUBLE)) THEN CAST(income AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(income AS DOUBLE)) THEN CAST(income AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'incomeerr' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(incomeerr AS DOUBLE)) THEN CAST(incomeerr AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(incomeerr AS DOUBLE)) THEN CAST(incomeerr AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'incomepercap' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(incomepercap AS DOUBLE)) THEN CAST(incomepercap AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(incomepercap AS DOUBLE)) THEN CAST(incomepercap AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'incomepercaperr' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(incomepercaperr AS DOUBLE)) THEN CAST(incomepercaperr AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(incomepercaperr AS DOUBLE)) THEN CAST(incomepercaperr AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'professional' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(professional AS DOUBLE)) THEN CAST(professional AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(professional AS DOUBLE)) THEN CAST(professional AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'service' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(service AS DOUBLE)) THEN CAST(service AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(service AS DOUBLE)) THEN CAST(service AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'office' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(office AS DOUBLE)) THEN CAST(office AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(office AS DOUBLE)) THEN CAST(office AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'construction' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(construction AS DOUBLE)) THEN CAST(construction AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(construction AS DOUBLE)) THEN CAST(construction AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'production' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(production AS DOUBLE)) THEN CAST(production AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(production AS DOUBLE)) THEN CAST(production AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'drive' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(drive AS DOUBLE)) THEN CAST(drive AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(drive AS DOUBLE)) THEN CAST(drive AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'carpool' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(carpool AS DOUBLE)) THEN CAST(carpool AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(carpool AS DOUBLE)) THEN CAST(carpool AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'transit' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(transit AS DOUBLE)) THEN CAST(transit AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(transit AS DOUBLE)) THEN CAST(transit AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'walk' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(walk AS DOUBLE)) THEN CAST(walk AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(walk AS DOUBLE)) THEN CAST(walk AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'othertransp' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(othertransp AS DOUBLE)) THEN CAST(othertransp AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(othertransp AS DOUBLE)) THEN CAST(othertransp AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'workathome' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(workathome AS DOUBLE)) THEN CAST(workathome AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(workathome AS DOUBLE)) THEN CAST(workathome AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'meancommute' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(meancommute AS DOUBLE)) THEN CAST(meancommute AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(meancommute AS DOUBLE)) THEN CAST(meancommute AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'employed' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(employed AS DOUBLE)) THEN CAST(employed AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(employed AS DOUBLE)) THEN CAST(employed AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'privatework' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(privatework AS DOUBLE)) THEN CAST(privatework AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(privatework AS DOUBLE)) THEN CAST(privatework AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'publicwork' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(publicwork AS DOUBLE)) THEN CAST(publicwork AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(publicwork AS DOUBLE)) THEN CAST(publicwork AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'selfemployed' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(selfemployed AS DOUBLE)) THEN CAST(selfemployed AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(selfemployed AS DOUBLE)) THEN CAST(selfemployed AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'familywork' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(familywork AS DOUBLE)) THEN CAST(familywork AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(familywork AS DOUBLE)) THEN CAST(familywork AS DOUBLE) END) > 0.025, false) AS keep FROM enc
UNION ALL
SELECT 'unemployment' AS column_name, var_pop(CASE WHEN NOT isnan(CAST(unemployment AS DOUBLE)) THEN CAST(unemployment AS DOUBLE) END) AS variance, coalesce(var_pop(CASE WHEN NOT isnan(CAST(unemployment AS DOUBLE)) THEN CAST(unemployment AS DOUBLE) END) > 0.025, false) AS keep FROM enc
