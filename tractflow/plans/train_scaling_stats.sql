-- Mean and population std of each feature over training rows after filling with the training median.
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
keyed AS (
SELECT t.census_tract, f.borough, f.relative_data_year, f.annual_evictions_x_borough, f.complaint_type,
       f.annual_complaint_counts, f.annual_grad_n, f.annual_dropped_out_n,
       t.totalpop, t.men, t.women, t.hispanic, t.white, t.black, t.native, t.asian, t.citizen, t.income, t.incomeerr, t.incomepercap, t.incomepercaperr, t.poverty, t.childpoverty, t.professional, t.service, t.office, t.construction, t.production, t.drive, t.carpool, t.transit, t.walk, t.othertransp, t.workathome, t.meancommute, t.employed, t.privatework, t.publicwork, t.selfemployed, t.familywork, t.unemployment
FROM t JOIN facts f ON t.borough = f.borough
),
r AS (
  SELECT census_tract, relative_data_year, complaint_type, borough,
         census_tract || '|' || CAST(relative_data_year AS VARCHAR) || '|' || coalesce(complaint_type, '') AS k
  FROM keyed
),
h AS (SELECT *, CAST(('0x' || substr(md5('1699:' || k), 1, 8)) AS BIGINT) AS hv FROM r),
c AS (SELECT borough, count(*) AS n_s FROM h GROUP BY borough),
tot AS (SELECT borough, n_s, sum(n_s) OVER () AS n, (sum(n_s) OVER () + 4) // 5 AS t FROM c),
b AS (
  SELECT borough, n_s, n, t, (t * n_s) // n AS base, t * n_s - ((t * n_s) // n) * n AS rem
  FROM tot
),
q AS (
  SELECT borough, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, borough ASC)
                                   <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM b
),
ranked AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.borough ORDER BY hv, k) AS rn, q.quota
  FROM h JOIN q ON h.borough = q.borough
),
split AS (
  SELECT census_tract, relative_data_year, complaint_type, borough, k,
         CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS split
  FROM ranked
),
train_enc AS (
  SELECT CAST(keyed.borough = 'bronx' AS DOUBLE) AS borough_bronx,
       CAST(keyed.borough = 'brooklyn' AS DOUBLE) AS borough_brooklyn,
       CAST(keyed.borough = 'manhattan' AS DOUBLE) AS borough_manhattan,
       CAST(keyed.borough = 'queens' AS DOUBLE) AS borough_queens,
       CAST(keyed.borough = 'staten island' AS DOUBLE) AS borough_staten_island,
       CAST(keyed.relative_data_year = -4 AS DOUBLE) AS relative_data_year_m4,
       CAST(keyed.relative_data_year = -3 AS DOUBLE) AS relative_data_year_m3,
       CAST(keyed.relative_data_year = -2 AS DOUBLE) AS relative_data_year_m2,
       CAST(keyed.relative_data_year = -1 AS DOUBLE) AS relative_data_year_m1,
       CAST(keyed.relative_data_year = 0 AS DOUBLE) AS relative_data_year_0,
       CAST(keyed.complaint_type = 'FELONY' AS DOUBLE) AS complaint_type_FELONY,
       CAST(keyed.complaint_type = 'MISDEMEANOR' AS DOUBLE) AS complaint_type_MISDEMEANOR,
       CAST(keyed.complaint_type = 'VIOLATION' AS DOUBLE) AS complaint_type_VIOLATION,
       keyed.annual_evictions_x_borough, keyed.annual_complaint_counts, keyed.annual_grad_n, keyed.annual_dropped_out_n, keyed.totalpop, keyed.men, keyed.women, keyed.hispanic, keyed.white, keyed.black, keyed.native, keyed.asian, keyed.citizen, keyed.income, keyed.incomeerr, keyed.incomepercap, keyed.incomepercaperr, keyed.poverty, keyed.childpoverty, keyed.professional, keyed.service, keyed.office, keyed.construction, keyed.production, keyed.drive, keyed.carpool, keyed.transit, keyed.walk, keyed.othertransp, keyed.workathome, keyed.meancommute, keyed.employed, keyed.privatework, keyed.publicwork, keyed.selfemployed, keyed.familywork, keyed.unemployment
  FROM keyed JOIN split s ON keyed.census_tract = s.census_tract
       AND keyed.relative_data_year = s.relative_data_year
       AND keyed.complaint_type IS NOT DISTINCT FROM s.complaint_type
  WHERE s.split = 'train'
),
filled AS (
SELECT coalesce(CASE WHEN NOT isnan(CAST(borough_bronx AS DOUBLE)) THEN CAST(borough_bronx AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(borough_bronx AS DOUBLE)) THEN CAST(borough_bronx AS DOUBLE) END) OVER ()) AS borough_bronx,
       coalesce(CASE WHEN NOT isnan(CAST(borough_brooklyn AS DOUBLE)) THEN CAST(borough_brooklyn AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(borough_brooklyn AS DOUBLE)) THEN CAST(borough_brooklyn AS DOUBLE) END) OVER ()) AS borough_brooklyn,
       coalesce(CASE WHEN NOT isnan(CAST(borough_manhattan AS DOUBLE)) THEN CAST(borough_manhattan AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(borough_manhattan AS DOUBLE)) THEN CAST(borough_manhattan AS DOUBLE) END) OVER ()) AS borough_manhattan,
       coalesce(CASE WHEN NOT isnan(CAST(borough_queens AS DOUBLE)) THEN CAST(borough_queens AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(borough_queens AS DOUBLE)) THEN CAST(borough_queens AS DOUBLE) END) OVER ()) AS borough_queens,
       coalesce(CASE WHEN NOT isnan(CAST(borough_staten_island AS DOUBLE)) THEN CAST(borough_staten_island AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(borough_staten_island AS DOUBLE)) THEN CAST(borough_staten_island AS DOUBLE) END) OVER ()) AS borough_staten_island,
       coalesce(CASE WHEN NOT isnan(CAST(relative_data_year_m4 AS DOUBLE)) THEN CAST(relative_data_year_m4 AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(relative_data_year_m4 AS DOUBLE)) THEN CAST(relative_data_year_m4 AS DOUBLE) END) OVER ()) AS relative_data_year_m4,
       coalesce(CASE WHEN NOT isnan(CAST(relative_data_year_m3 AS DOUBLE)) THEN CAST(relative_data_year_m3 AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(relative_data_year_m3 AS DOUBLE)) THEN CAST(relative_data_year_m3 AS DOUBLE) END) OVER ()) AS relative_data_year_m3,
       coalesce(CASE WHEN NOT isnan(CAST(relative_data_year_m2 AS DOUBLE)) THEN CAST(relative_data_year_m2 AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(relative_data_year_m2 AS DOUBLE)) THEN CAST(relative_data_year_m2 AS DOUBLE) END) OVER ()) AS relative_data_year_m2,
       coalesce(CASE WHEN NOT isnan(CAST(relative_data_year_m1 AS DOUBLE)) THEN CAST(relative_data_year_m1 AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(relative_data_year_m1 AS DOUBLE)) THEN CAST(relative_data_year_m1 AS DOUBLE) END) OVER ()) AS relative_data_year_m1,
       coalesce(CASE WHEN NOT isnan(CAST(relative_data_year_0 AS DOUBLE)) THEN CAST(relative_data_year_0 AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(relative_data_year_0 AS DOUBLE)) THEN CAST(relative_data_year_0 AS DOUBLE) END) OVER ()) AS relative_data_year_0,
       coalesce(CASE WHEN NOT isnan(CAST(complaint_type_FELONY AS DOUBLE)) THEN CAST(complaint_type_FELONY AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(complaint_type_FELONY AS DOUBLE)) THEN CAST(complaint_type_FELONY AS DOUBLE) END) OVER ()) AS complaint_type_FELONY,
       coalesce(CASE WHEN NOT isnan(CAST(complaint_type_MISDEMEANOR AS DOUBLE)) THEN CAST(complaint_type_MISDEMEANOR AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(complaint_type_MISDEMEANOR AS DOUBLE)) THEN CAST(complaint_type_MISDEMEANOR AS DOUBLE) END) OVER ()) AS complaint_type_MISDEMEANOR,
       coalesce(CASE WHEN NOT isnan(CAST(complaint_type_VIOLATION AS DOUBLE)) THEN CAST(complaint_type_VIOLATION AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(complaint_type_VIOLATION AS DOUBLE)) THEN CAST(complaint_type_VIOLATION AS DOUBLE) END) OVER ()) AS complaint_type_VIOLATION,
       coalesce(CASE WHEN NOT isnan(CAST(annual_evictions_x_borough AS DOUBLE)) THEN CAST(annual_evictions_x_borough AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(annual_evictions_x_borough AS DOUBLE)) THEN CAST(annual_evictions_x_borough AS DOUBLE) END) OVER ()) AS annual_evictions_x_borough,
       coalesce(CASE WHEN NOT isnan(CAST(annual_complaint_counts AS DOUBLE)) THEN CAST(annual_complaint_counts AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(annual_complaint_counts AS DOUBLE)) THEN CAST(annual_complaint_counts AS DOUBLE) END) OVER ()) AS annual_complaint_counts,
       coalesce(CASE WHEN NOT isnan(CAST(annual_grad_n AS DOUBLE)) THEN CAST(annual_grad_n AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(annual_grad_n AS DOUBLE)) THEN CAST(annual_grad_n AS DOUBLE) END) OVER ()) AS annual_grad_n,
       coalesce(CASE WHEN NOT isnan(CAST(annual_dropped_out_n AS DOUBLE)) THEN CAST(annual_dropped_out_n AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(annual_dropped_out_n AS DOUBLE)) THEN CAST(annual_dropped_out_n AS DOUBLE) END) OVER ()) AS annual_dropped_out_n,
       coalesce(CASE WHEN NOT isnan(CAST(totalpop AS DOUBLE)) THEN CAST(totalpop AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(totalpop AS DOUBLE)) THEN CAST(totalpop AS DOUBLE) END) OVER ()) AS totalpop,
       coalesce(CASE WHEN NOT isnan(CAST(men AS DOUBLE)) THEN CAST(men AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(men AS DOUBLE)) THEN CAST(men AS DOUBLE) END) OVER ()) AS men,
       coalesce(CASE WHEN NOT isnan(CAST(women AS DOUBLE)) THEN CAST(women AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(women AS DOUBLE)) THEN CAST(women AS DOUBLE) END) OVER ()) AS women,
       coalesce(CASE WHEN NOT isnan(CAST(hispanic AS DOUBLE)) THEN CAST(hispanic AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(hispanic AS DOUBLE)) THEN CAST(hispanic AS DOUBLE) END) OVER ()) AS hispanic,
       coalesce(CASE WHEN NOT isnan(CAST(white AS DOUBLE)) THEN CAST(white AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(white AS DOUBLE)) THEN CAST(white AS DOUBLE) END) OVER ()) AS white,
       coalesce(CASE WHEN NOT isnan(CAST(black AS DOUBLE)) THEN CAST(black AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(black AS DOUBLE)) THEN CAST(black AS DOUBLE) END) OVER ()) AS black,
       coalesce(CASE WHEN NOT isnan(CAST(native AS DOUBLE)) THEN CAST(native AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(native AS DOUBLE)) THEN CAST(native AS DOUBLE) END) OVER ()) AS native,
       coalesce(CASE WHEN NOT isnan(CAST(asian AS DOUBLE)) THEN CAST(asian AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(asian AS DOUBLE)) THEN CAST(asian AS DOUBLE) END) OVER ()) AS asian,
       coalesce(CASE WHEN NOT isnan(CAST(citizen AS DOUBLE)) THEN CAST(citizen AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(citizen AS DOUBLE)) THEN CAST(citizen AS DOUBLE) END) OVER ()) AS citizen,
       coalesce(CASE WHEN NOT isnan(CAST(income AS DOUBLE)) THEN CAST(income AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(income AS DOUBLE)) THEN CAST(income AS DOUBLE) END) OVER ()) AS income,
       coalesce(CASE WHEN NOT isnan(CAST(incomeerr AS DOUBLE)) THEN CAST(incomeerr AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(incomeerr AS DOUBLE)) THEN CAST(incomeerr AS DOUBLE) END) OVER ()) AS incomeerr,
       coalesce(CASE WHEN NOT isnan(CAST(incomepercap AS DOUBLE)) THEN CAST(incomepercap AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(incomepercap AS DOUBLE)) THEN CAST(incomepercap AS DOUBLE) END) OVER ()) AS incomepercap,
       coalesce(CASE WHEN NOT isnan(CAST(incomepercaperr AS DOUBLE)) THEN CAST(incomepercaperr AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(incomepercaperr AS DOUBLE)) THEN CAST(incomepercaperr AS DOUBLE) END) OVER ()) AS incomepercaperr,
       coalesce(CASE WHEN NOT isnan(CAST(professional AS DOUBLE)) THEN CAST(professional AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(professional AS DOUBLE)) THEN CAST(professional AS DOUBLE) END) OVER ()) AS professional,
       coalesce(CASE WHEN NOT isnan(CAST(service AS DOUBLE)) THEN CAST(service AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(service AS DOUBLE)) THEN CAST(service AS DOUBLE) END) OVER ()) AS service,
       coalesce(CASE WHEN NOT isnan(CAST(office AS DOUBLE)) THEN CAST(office AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(office AS DOUBLE)) THEN CAST(office AS DOUBLE) END) OVER ()) AS office,
       coalesce(CASE WHEN NOT isnan(CAST(construction AS DOUBLE)) THEN CAST(construction AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(construction AS DOUBLE)) THEN CAST(construction AS DOUBLE) END) OVER ()) AS construction,
       coalesce(CASE WHEN NOT isnan(CAST(production AS DOUBLE)) THEN CAST(production AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(production AS DOUBLE)) THEN CAST(production AS DOUBLE) END) OVER ()) AS production,
       coalesce(CASE WHEN NOT isnan(CAST(drive AS DOUBLE)) THEN CAST(drive AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(drive AS DOUBLE)) THEN CAST(drive AS DOUBLE) END) OVER ()) AS drive,
       coalesce(CASE WHEN NOT isnan(CAST(carpool AS DOUBLE)) THEN CAST(carpool AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(carpool AS DOUBLE)) THEN CAST(carpool AS DOUBLE) END) OVER ()) AS carpool,
       coalesce(CASE WHEN NOT isnan(CAST(transit AS DOUBLE)) THEN CAST(transit AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(transit AS DOUBLE)) THEN CAST(transit AS DOUBLE) END) OVER ()) AS transit,
       coalesce(CASE WHEN NOT isnan(CAST(walk AS DOUBLE)) THEN CAST(walk AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(walk AS DOUBLE)) THEN CAST(walk AS DOUBLE) END) OVER ()) AS walk,
       coalesce(CASE WHEN NOT isnan(CAST(othertransp AS DOUBLE)) THEN CAST(othertransp AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(othertransp AS DOUBLE)) THEN CAST(othertransp AS DOUBLE) END) OVER ()) AS othertransp,
       coalesce(CASE WHEN NOT isnan(CAST(workathome AS DOUBLE)) THEN CAST(workathome AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(workathome AS DOUBLE)) THEN CAST(workathome AS DOUBLE) END) OVER ()) AS workathome,
       coalesce(CASE WHEN NOT isnan(CAST(meancommute AS DOUBLE)) THEN CAST(meancommute AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(meancommute AS DOUBLE)) THEN CAST(meancommute AS DOUBLE) END) OVER ()) AS meancommute,
       coalesce(CASE WHEN NOT isnan(CAST(employed AS DOUBLE)) THEN CAST(employed AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(employed AS DOUBLE)) THEN CAST(employed AS DOUBLE) END) OVER ()) AS employed,
       coalesce(CASE WHEN NOT isnan(CAST(privatework AS DOUBLE)) THEN CAST(privatework AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(privatework AS DOUBLE)) THEN CAST(privatework AS DOUBLE) END) OVER ()) AS privatework,
       coalesce(CASE WHEN NOT isnan(CAST(publicwork AS DOUBLE)) THEN CAST(publicwork AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(publicwork AS DOUBLE)) THEN CAST(publicwork AS DOUBLE) END) OVER ()) AS publicwork,
       coalesce(CASE WHEN NOT isnan(CAST(selfemployed AS DOUBLE)) THEN CAST(selfemployed AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(selfemployed AS DOUBLE)) THEN CAST(selfemployed AS DOUBLE) END) OVER ()) AS selfemployed,
       coalesce(CASE WHEN NOT isnan(CAST(familywork AS DOUBLE)) THEN CAST(familywork AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(familywork AS DOUBLE)) THEN CAST(familywork AS DOUBLE) END) OVER ()) AS familywork,
       coalesce(CASE WHEN NOT isnan(CAST(unemployment AS DOUBLE)) THEN CAST(unemployment AS DOUBLE) END, median(CASE WHEN NOT isnan(CAST(unemployment AS DOUBLE)) THEN CAST(unemployment AS DOUBLE) END) OVER ()) AS unemployment
FROM train_enc
)
SELECT 'borough_bronx' AS column_name, avg(borough_bronx) AS mean, stddev_pop(borough_bronx) AS std FROM filled
UNION ALL
SELECT 'borough_brooklyn' AS column_name, avg(borough_brooklyn) AS mean, stddev_pop(borough_brooklyn) AS std FROM filled
UNION ALL
SELECT 'borough_manhattan' AS column_name, avg(borough_manhattan) AS mean, stddev_pop(borough_manhattan) AS std FROM filled
UNION ALL
SELECT 'borough_queens' AS column_name, avg(borough_queens) AS mean, stddev_pop(borough_queens) AS std FROM filled
UNION ALL
SELECT 'borough_staten_island' AS column_name, avg(borough_staten_island) AS mean, stddev_pop(borough_staten_island) AS std FROM filled
UNION ALL
SELECT 'relative_data_year_m4' AS column_name, avg(relative_data_year_m4) AS mean, stddev_pop(relative_data_year_m4) AS std FROM filled
UNION ALL
SELECT 'relative_data_year_m3' AS column_name, avg(relative_data_year_m3) AS mean, stddev_pop(relative_data_year_m3) AS std FROM filled
UNION ALL
SELECT 'relative_data_year_m2' AS column_name, avg(relative_data_year_m2) AS mean, stddev_pop(relative_data_year_m2) AS std FROM filled
UNION ALL
SELECT 'relative_data_year_m1' AS column_name, avg(relative_data_year_m1) AS mean, stddev_pop(relative_data_year_m1) AS std FROM filled
UNION ALL
SELECT 'relative_data_year_0' AS column_name, avg(relative_data_year_0) AS mean, stddev_pop(relative_data_year_0) AS std FROM filled
UNION ALL
SELECT 'complaint_type_FELONY' AS column_name, avg(complaint_type_FELONY) AS mean, stddev_pop(complaint_type_FELONY) AS std FROM filled
UNION ALL
SELECT 'complaint_type_MISDEMEANOR' AS column_name, avg(complaint_type_MISDEMEANOR) AS mean, stddev_pop(complaint_type_MISDEMEANOR) AS std FROM filled
UNION ALL
SELECT 'complaint_type_VIOLATION' AS column_name, avg(complaint_type_VIOLATION) AS mean, stddev_pop(complaint_type_VIOLATION) AS std FROM filled
UNION ALL
SELECT 'annual_evictions_x_borough' AS column_name, avg(annual_evictions_x_borough) AS mean, stddev_pop(annual_evictions_x_borough) AS std FROM filled
UNION ALL
SELECT 'annual_complaint_counts' AS column_name, avg(annual_complaint_counts) AS mean, stddev_pop(annual_complaint_counts) AS std FROM filled
UNION ALL
SELECT 'annual_grad_n' AS column_name, avg(annual_grad_n) AS mean, stddev_pop(annual_grad_n) AS std FROM filled
UNION ALL
SELECT 'annual_dropped_out_n' AS column_name, avg(annual_dropped_out_n) AS mean, stddev_pop(annual_dropped_out_n) AS std FROM filled
UNION ALL
SELECT 'totalpop' AS column_name, avg(totalpop) AS mean, stddev_pop(totalpop) AS std FROM filled
UNION ALL
SELECT 'men' AS column_name, avg(men) AS mean, stddev_pop(men) AS std FROM filled
UNION ALL
SELECT 'women' AS column_name, avg(women) AS mean, stddev_pop(women) AS std FROM filled
UNION ALL
SELECT 'hispanic' AS column_name, avg(hispanic) AS mean, stddev_pop(hispanic) AS std FROM filled
UNION ALL
SELECT 'white' AS column_name, avg(white) AS mean, stddev_pop(white) AS std FROM filled
UNION ALL
SELECT 'black' AS column_name, avg(black) AS mean, stddev_pop(black) AS std FROM filled
UNION ALL
SELECT 'native' AS column_name, avg(native) AS mean, stddev_pop(native) AS std FROM filled
UNION ALL
SELECT 'asian' AS column_name, avg(asian) AS mean, stddev_pop(asian) AS std FROM filled
UNION ALL
SELECT 'citizen' AS column_name, avg(citizen) AS mean, stddev_pop(citizen) AS std FROM filled
UNION ALL
SELECT 'income' AS column_name, avg(income) AS mean, stddev_pop(income) AS std FROM filled
UNION ALL
SELECT 'incomeerr' AS column_name, avg(incomeerr) AS mean, stddev_pop(incomeerr) AS std FROM filled
UNION ALL
SELECT 'incomepercap' AS column_name, avg(incomepercap) AS mean, stddev_pop(incomepercap) AS std FROM filled
UNION ALL
SELECT 'incomepercaperr' AS column_name, avg(incomepercaperr) AS mean, stddev_pop(incomepercaperr) AS std FROM filled
UNION ALL
SELECT 'professional' AS column_name, avg(professional) AS mean, stddev_pop(professional) AS std FROM filled
UNION ALL
SELECT 'service' AS column_name, avg(service) AS mean, stddev_pop(service) AS std FROM filled
UNION ALL
SELECT 'office' AS column_name, avg(office) AS mean, stddev_pop(office) AS std FROM filled
UNION ALL
SELECT 'construction' AS column_name, avg(construction) AS mean, stddev_pop(construction) AS std FROM filled
UNION ALL
SELECT 'production' AS column_name, avg(production) AS mean, stddev_pop(production) AS std FROM filled
UNION ALL
SELECT 'drive' AS column_name, avg(drive) AS mean, stddev_pop(drive) AS std FROM filled
UNION ALL
SELECT 'carpool' AS column_name, avg(carpool) AS mean, stddev_pop(carpool) AS std FROM filled
UNION ALL
SELECT 'transit' AS column_name, avg(transit) AS mean, stddev_pop(transit) AS std FROM filled
UNION ALL
SELECT 'walk' AS column_name, avg(walk) AS mean, stddev_pop(walk) AS std FROM filled
UNION ALL
SELECT 'othertransp' AS column_name, avg(othertransp) AS mean, stddev_pop(othertransp) AS std FROM filled
UNION ALL
SELECT 'workathome' AS column_name, avg(workathome) AS mean, stddev_pop(workathome) AS std FROM filled
UNION ALL
SELECT 'meancommute' AS column_name, avg(meancommute) AS mean, stddev_pop(meancommute) AS std FROM filled
UNION ALL
SELECT 'employed' AS column_name, avg(employed) AS mean, stddev_pop(employed) AS std FROM filled
UNION ALL
SELECT 'privatework' AS column_name, avg(privatework) AS mean, stddev_pop(privatework) AS std FROM filled
UNION ALL
SELECT 'publicwork' AS column_name, avg(publicwork) AS mean, stddev_pop(publicwork) AS std FROM filled
UNION ALL
SELECT 'selfemployed' AS column_name, avg(selfemployed) AS mean, stddev_pop(selfemployed) AS std FROM filled
UNION ALL
SELECT 'familywork' AS column_name, avg(familywork) AS mean, stddev_pop(familywork) AS std FROM filled
UNION ALL
SELECT 'unemployment' AS column_name, avg(unemployment) AS mean, stddev_pop(unemployment) AS std FROM filled
