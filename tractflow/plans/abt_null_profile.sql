-- Missing values (NULL or NaN) per column of the base table.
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
)
SELECT 'borough' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE borough IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'relative_data_year' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE relative_data_year IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'annual_evictions_x_borough' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE annual_evictions_x_borough IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'complaint_type' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE complaint_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'annual_complaint_counts' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE annual_complaint_counts IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'annual_grad_n' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (annual_grad_n IS NULL OR isnan(annual_grad_n))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'annual_dropped_out_n' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (annual_dropped_out_n IS NULL OR isnan(annual_dropped_out_n))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'totalpop' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE totalpop IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'men' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE men IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'women' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE women IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'hispanic' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (hispanic IS NULL OR isnan(hispanic))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'white' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (white IS NULL OR isnan(white))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'black' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (black IS NULL OR isnan(black))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'native' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (native IS NULL OR isnan(native))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'asian' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (asian IS NULL OR isnan(asian))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'citizen' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE citizen IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'income' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE income IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'incomeerr' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE incomeerr IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'incomepercap' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE incomepercap IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'incomepercaperr' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE incomepercaperr IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'poverty' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (poverty IS NULL OR isnan(poverty))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'childpoverty' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (childpoverty IS NULL OR isnan(childpoverty))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'professional' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (professional IS NULL OR isnan(professional))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'service' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (service IS NULL OR isnan(service))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'office' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (office IS NULL OR isnan(office))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'construction' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (construction IS NULL OR isnan(construction))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'production' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (production IS NULL OR isnan(production))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'drive' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (drive IS NULL OR isnan(drive))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'carpool' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (carpool IS NULL OR isnan(carpool))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'transit' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (transit IS NULL OR isnan(transit))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'walk' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (walk IS NULL OR isnan(walk))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'othertransp' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (othertransp IS NULL OR isnan(othertransp))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'workathome' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (workathome IS NULL OR isnan(workathome))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'meancommute' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (meancommute IS NULL OR isnan(meancommute))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'employed' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE employed IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'privatework' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (privatework IS NULL OR isnan(privatework))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'publicwork' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (publicwork IS NULL OR isnan(publicwork))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'selfemployed' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (selfemployed IS NULL OR isnan(selfemployed))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'familywork' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (familywork IS NULL OR isnan(familywork))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
UNION ALL
SELECT 'unemployment' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE (unemployment IS NULL OR isnan(unemployment))) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM abt
