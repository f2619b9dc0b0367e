-- Row count for each combination of missing base-table columns.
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
patterns AS (
  SELECT concat_ws(',', CASE WHEN borough IS NULL THEN 'borough' END,
         CASE WHEN relative_data_year IS NULL THEN 'relative_data_year' END,
         CASE WHEN annual_evictions_x_borough IS NULL THEN 'annual_evictions_x_borough' END,
         CASE WHEN complaint_type IS NULL THEN 'complaint_type' END,
         CASE WHEN annual_complaint_counts IS NULL THEN 'annual_complaint_counts' END,
         CASE WHEN (annual_grad_n IS NULL OR isnan(annual_grad_n)) THEN 'annual_grad_n' END,
         CASE WHEN (annual_dropped_out_n IS NULL OR isnan(annual_dropped_out_n)) THEN 'annual_dropped_out_n' END,
         CASE WHEN totalpop IS NULL THEN 'totalpop' END,
         CASE WHEN men IS NULL THEN 'men' END,
         CASE WHEN women IS NULL THEN 'women' END,
         CASE WHEN (hispanic IS NULL OR isnan(hispanic)) THEN 'hispanic' END,
         CASE WHEN (white IS NULL OR isnan(white)) THEN 'white' END,
         CASE WHEN (black IS NULL OR isnan(black)) THEN 'black' END,
         CASE WHEN (native IS NULL OR isnan(native)) THEN 'native' END,
         CASE WHEN (asian IS NULL OR isnan(asian)) THEN 'asian' END,
         CASE WHEN citizen IS NULL THEN 'citizen' END,
         CASE WHEN income IS NULL THEN 'income' END,
         CASE WHEN incomeerr IS NULL THEN 'incomeerr' END,
         CASE WHEN incomepercap IS NULL THEN 'incomepercap' END,
         CASE WHEN incomepercaperr IS NULL THEN 'incomepercaperr' END,
         CASE WHEN (poverty IS NULL OR isnan(poverty)) THEN 'poverty' END,
         CASE WHEN (childpoverty IS NULL OR isnan(childpoverty)) THEN 'childpoverty' END,
         CASE WHEN (professional IS NULL OR isnan(professional)) THEN 'professional' END,
         CASE WHEN (service IS NULL OR isnan(service)) THEN 'service' END,
         CASE WHEN (office IS NULL OR isnan(office)) THEN 'office' END,
         CASE WHEN (construction IS NULL OR isnan(construction)) THEN 'construction' END,
         CASE WHEN (production IS NULL OR isnan(production)) THEN 'production' END,
         CASE WHEN (drive IS NULL OR isnan(drive)) THEN 'drive' END,
         CASE WHEN (carpool IS NULL OR isnan(carpool)) THEN 'carpool' END,
         CASE WHEN (transit IS NULL OR isnan(transit)) THEN 'transit' END,
         CASE WHEN (walk IS NULL OR isnan(walk)) THEN 'walk' END,
         CASE WHEN (othertransp IS NULL OR isnan(othertransp)) THEN 'othertransp' END,
         CASE WHEN (workathome IS NULL OR isnan(workathome)) THEN 'workathome' END,
         CASE WHEN (meancommute IS NULL OR isnan(meancommute)) THEN 'meancommute' END,
         CASE WHEN employed IS NULL THEN 'employed' END,
         CASE WHEN (privatework IS NULL OR isnan(privatework)) THEN 'privatework' END,
         CASE WHEN (publicwork IS NULL OR isnan(publicwork)) THEN 'publicwork' END,
         CASE WHEN (selfemployed IS NULL OR isnan(selfemployed)) THEN 'selfemployed' END,
         CASE WHEN (familywork IS NULL OR isnan(familywork)) THEN 'familywork' END,
         CASE WHEN (unemployment IS NULL OR isnan(unemployment)) THEN 'unemployment' END) AS pattern,
         CAST(CAST(borough IS NULL AS INTEGER) + CAST(relative_data_year IS NULL AS INTEGER) + CAST(annual_evictions_x_borough IS NULL AS INTEGER) + CAST(complaint_type IS NULL AS INTEGER) + CAST(annual_complaint_counts IS NULL AS INTEGER) + CAST((annual_grad_n IS NULL OR isnan(annual_grad_n)) AS INTEGER) + CAST((annual_dropped_out_n IS NULL OR isnan(annual_dropped_out_n)) AS INTEGER) + CAST(totalpop IS NULL AS INTEGER) + CAST(men IS NULL AS INTEGER) + CAST(women IS NULL AS INTEGER) + CAST((hispanic IS NULL OR isnan(hispanic)) AS INTEGER) + CAST((white IS NULL OR isnan(white)) AS INTEGER) + CAST((black IS NULL OR isnan(black)) AS INTEGER) + CAST((native IS NULL OR isnan(native)) AS INTEGER) + CAST((asian IS NULL OR isnan(asian)) AS INTEGER) + CAST(citizen IS NULL AS INTEGER) + CAST(income IS NULL AS INTEGER) + CAST(incomeerr IS NULL AS INTEGER) + CAST(incomepercap IS NULL AS INTEGER) + CAST(incomepercaperr IS NULL AS INTEGER) + CAST((poverty IS NULL OR isnan(poverty)) AS INTEGER) + CAST((childpoverty IS NULL OR isnan(childpoverty)) AS INTEGER) + CAST((professional IS NULL OR isnan(professional)) AS INTEGER) + CAST((service IS NULL OR isnan(service)) AS INTEGER) + CAST((office IS NULL OR isnan(office)) AS INTEGER) + CAST((construction IS NULL OR isnan(construction)) AS INTEGER) + CAST((production IS NULL OR isnan(production)) AS INTEGER) + CAST((drive IS NULL OR isnan(drive)) AS INTEGER) + CAST((carpool IS NULL OR isnan(carpool)) AS INTEGER) + CAST((transit IS NULL OR isnan(transit)) AS INTEGER) + CAST((walk IS NULL OR isnan(walk)) AS INTEGER) + CAST((othertransp IS NULL OR isnan(othertransp)) AS INTEGER) + CAST((workathome IS NULL OR isnan(workathome)) AS INTEGER) + CAST((meancommute IS NULL OR isnan(meancommute)) AS INTEGER) + CAST(employed IS NULL AS INTEGER) + CAST((privatework IS NULL OR isnan(privatework)) AS INTEGER) + CAST((publicwork IS NULL OR isnan(publicwork)) AS INTEGER) + CAST((selfemployed IS NULL OR isnan(selfemployed)) AS INTEGER) + CAST((familywork IS NULL OR isnan(familywork)) AS INTEGER) + CAST((unemployment IS NULL OR isnan(unemployment)) AS INTEGER) AS INTEGER) AS missing_columns
  FROM abt
)
SELECT pattern, missing_columns, CAST(count(*) AS BIGINT) AS rows FROM patterns GROUP BY ALL
