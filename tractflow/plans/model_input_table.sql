-- Key, split, label and the 48 features filled with training medians and standardised with training mean and population std.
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
enc AS (
  SELECT s.census_tract, s.relative_data_year, s.complaint_type, s.split,
         CAST(k.childpoverty AS DOUBLE) AS label,
         CAST(k.borough = 'bronx' AS DOUBLE) AS borough_bronx,
         CAST(k.borough = 'brooklyn' AS DOUBLE) AS borough_brooklyn,
         CAST(k.borough = 'manhattan' AS DOUBLE) AS borough_manhattan,
         CAST(k.borough = 'queens' AS DOUBLE) AS borough_queens,
         CAST(k.borough = 'staten island' AS DOUBLE) AS borough_staten_island,
         CAST(k.relative_data_year = -4 AS DOUBLE) AS relative_data_year_m4,
         CAST(k.relative_data_year = -3 AS DOUBLE) AS relative_data_year_m3,
         CAST(k.relative_data_year = -2 AS DOUBLE) AS relative_data_year_m2,
         CAST(k.relative_data_year = -1 AS DOUBLE) AS relative_data_year_m1,
         CAST(k.relative_data_year = 0 AS DOUBLE) AS relative_data_year_0,
         CAST(k.complaint_type = 'FELONY' AS DOUBLE) AS complaint_type_FELONY,
         CAST(k.complaint_type = 'MISDEMEANOR' AS DOUBLE) AS complaint_type_MISDEMEANOR,
         CAST(k.complaint_type = 'VIOLATION' AS DOUBLE) AS complaint_type_VIOLATION,
         CAST(k.annual_evictions_x_borough AS DOUBLE) AS annual_evictions_x_borough,
         CAST(k.annual_complaint_counts AS DOUBLE) AS annual_complaint_counts,
         CAST(k.annual_grad_n AS DOUBLE) AS annual_grad_n,
         CAST(k.annual_dropped_out_n AS DOUBLE) AS annual_dropped_out_n,
         CAST(k.totalpop AS DOUBLE) AS totalpop,
         CAST(k.men AS DOUBLE) AS men,
         CAST(k.women AS DOUBLE) AS women,
         CAST(k.hispanic AS DOUBLE) AS hispanic,
         CAST(k.white AS DOUBLE) AS white,
         CAST(k.black AS DOUBLE) AS black,
         CAST(k.native AS DOUBLE) AS native,
         CAST(k.asian AS DOUBLE) AS asian,
         CAST(k.citizen AS DOUBLE) AS citizen,
         CAST(k.income AS DOUBLE) AS income,
         CAST(k.incomeerr AS DOUBLE) AS incomeerr,
         CAST(k.incomepercap AS DOUBLE) AS incomepercap,
         CAST(k.incomepercaperr AS DOUBLE) AS incomepercaperr,
         CAST(k.professional AS DOUBLE) AS professional,
         CAST(k.service AS DOUBLE) AS service,
         CAST(k.office AS DOUBLE) AS office,
         CAST(k.construction AS DOUBLE) AS construction,
         CAST(k.production AS DOUBLE) AS production,
         CAST(k.drive AS DOUBLE) AS drive,
         CAST(k.carpool AS DOUBLE) AS carpool,
         CAST(k.transit AS DOUBLE) AS transit,
         CAST(k.walk AS DOUBLE) AS walk,
         CAST(k.othertransp AS DOUBLE) AS othertransp,
         CAST(k.workathome AS DOUBLE) AS workathome,
         CAST(k.meancommute AS DOUBLE) AS meancommute,
         CAST(k.employed AS DOUBLE) AS employed,
         CAST(k.privatework AS DOUBLE) AS privatework,
         CAST(k.publicwork AS DOUBLE) AS publicwork,
         CAST(k.selfemployed AS DOUBLE) AS selfemployed,
         CAST(k.familywork AS DOUBLE) AS familywork,
         CAST(k.unemployment AS DOUBLE) AS unemployment
  FROM keyed k JOIN split s ON k.census_tract = s.census_tract
       AND k.relative_data_year = s.relative_data_year
       AND k.complaint_type IS NOT DISTINCT FROM s.complaint_type
),
filled AS (
  SELECT census_tract, relative_data_year, complaint_type, split, label,
         coalesce(CASE WHEN NOT isnan(borough_bronx) THEN borough_bronx END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(borough_bronx) THEN borough_bronx END END) OVER ()) AS borough_bronx,
         coalesce(CASE WHEN NOT isnan(borough_brooklyn) THEN borough_brooklyn END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(borough_brooklyn) THEN borough_brooklyn END END) OVER ()) AS borough_brooklyn,
         coalesce(CASE WHEN NOT isnan(borough_manhattan) THEN borough_manhattan END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(borough_manhattan) THEN borough_manhattan END END) OVER ()) AS borough_manhattan,
         coalesce(CASE WHEN NOT isnan(borough_queens) THEN borough_queens END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(borough_queens) THEN borough_queens END END) OVER ()) AS borough_queens,
         coalesce(CASE WHEN NOT isnan(borough_staten_island) THEN borough_staten_island END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(borough_staten_island) THEN borough_staten_island END END) OVER ()) AS borough_staten_island,
         coalesce(CASE WHEN NOT isnan(relative_data_year_m4) THEN relative_data_year_m4 END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(relative_data_year_m4) THEN relative_data_year_m4 END END) OVER ()) AS relative_data_year_m4,
         coalesce(CASE WHEN NOT isnan(relative_data_year_m3) THEN relative_data_year_m3 END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(relative_data_year_m3) THEN relative_data_year_m3 END END) OVER ()) AS relative_data_year_m3,
         coalesce(CASE WHEN NOT isnan(relative_data_year_m2) THEN relative_data_year_m2 END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(relative_data_year_m2) THEN relative_data_year_m2 END END) OVER ()) AS relative_data_year_m2,
         coalesce(CASE WHEN NOT isnan(relative_data_year_m1) THEN relative_data_year_m1 END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(relative_data_year_m1) THEN relative_data_year_m1 END END) OVER ()) AS relative_data_year_m1,
         coalesce(CASE WHEN NOT isnan(relative_data_year_0) THEN relative_data_year_0 END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(relative_data_year_0) THEN relative_data_year_0 END END) OVER ()) AS relative_data_year_0,
         coalesce(CASE WHEN NOT isnan(complaint_type_FELONY) THEN complaint_type_FELONY END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(complaint_type_FELONY) THEN complaint_type_FELONY END END) OVER ()) AS complaint_type_FELONY,
         coalesce(CASE WHEN NOT isnan(complaint_type_MISDEMEANOR) THEN complaint_type_MISDEMEANOR END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(complaint_type_MISDEMEANOR) THEN complaint_type_MISDEMEANOR END END) OVER ()) AS complaint_type_MISDEMEANOR,
         coalesce(CASE WHEN NOT isnan(complaint_type_VIOLATION) THEN complaint_type_VIOLATION END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(complaint_type_VIOLATION) THEN complaint_type_VIOLATION END END) OVER ()) AS complaint_type_VIOLATION,
         coalesce(CASE WHEN NOT isnan(annual_evictions_x_borough) THEN annual_evictions_x_borough END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(annual_evictions_x_borough) THEN annual_evictions_x_borough END END) OVER ()) AS annual_evictions_x_borough,
         coalesce(CASE WHEN NOT isnan(annual_complaint_counts) THEN annual_complaint_counts END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(annual_complaint_counts) THEN annual_complaint_counts END END) OVER ()) AS annual_complaint_counts,
         coalesce(CASE WHEN NOT isnan(annual_grad_n) THEN annual_grad_n END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(annual_grad_n) THEN annual_grad_n END END) OVER ()) AS annual_grad_n,
         coalesce(CASE WHEN NOT isnan(annual_dropped_out_n) THEN annual_dropped_out_n END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(annual_dropped_out_n) THEN annual_dropped_out_n END END) OVER ()) AS annual_dropped_out_n,
         coalesce(CASE WHEN NOT isnan(totalpop) THEN totalpop END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(totalpop) THEN totalpop END END) OVER ()) AS totalpop,
         coalesce(CASE WHEN NOT isnan(men) THEN men END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(men) THEN men END END) OVER ()) AS men,
         coalesce(CASE WHEN NOT isnan(women) THEN women END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(women) THEN women END END) OVER ()) AS women,
         coalesce(CASE WHEN NOT isnan(hispanic) THEN hispanic END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(hispanic) THEN hispanic END END) OVER ()) AS hispanic,
         coalesce(CASE WHEN NOT isnan(white) THEN white END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(white) THEN white END END) OVER ()) AS white,
         coalesce(CASE WHEN NOT isnan(black) THEN black END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(black) THEN black END END) OVER ()) AS black,
         coalesce(CASE WHEN NOT isnan(native) THEN native END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(native) THEN native END END) OVER ()) AS native,
         coalesce(CASE WHEN NOT isnan(asian) THEN asian END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(asian) THEN asian END END) OVER ()) AS asian,
         coalesce(CASE WHEN NOT isnan(citizen) THEN citizen END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(citizen) THEN citizen END END) OVER ()) AS citizen,
         coalesce(CASE WHEN NOT isnan(income) THEN income END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(income) THEN income END END) OVER ()) AS income,
         coalesce(CASE WHEN NOT isnan(incomeerr) THEN incomeerr END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(incomeerr) THEN incomeerr END END) OVER ()) AS incomeerr,
         coalesce(CASE WHEN NOT isnan(incomepercap) THEN incomepercap END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(incomepercap) THEN incomepercap END END) OVER ()) AS incomepercap,
         coalesce(CASE WHEN NOT isnan(incomepercaperr) THEN incomepercaperr END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(incomepercaperr) THEN incomepercaperr END END) OVER ()) AS incomepercaperr,
         coalesce(CASE WHEN NOT isnan(professional) THEN professional END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(professional) THEN professional END END) OVER ()) AS professional,
         coalesce(CASE WHEN NOT isnan(service) THEN service END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(service) THEN service END END) OVER ()) AS service,
         coalesce(CASE WHEN NOT isnan(office) THEN office END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(office) THEN office END END) OVER ()) AS office,
         coalesce(CASE WHEN NOT isnan(construction) THEN construction END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(construction) THEN construction END END) OVER ()) AS construction,
         coalesce(CASE WHEN NOT isnan(production) THEN production END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(production) THEN production END END) OVER ()) AS production,
         coalesce(CASE WHEN NOT isnan(drive) THEN drive END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(drive) THEN drive END END) OVER ()) AS drive,
         coalesce(CASE WHEN NOT isnan(carpool) THEN carpool END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(carpool) THEN carpool END END) OVER ()) AS carpool,
         coalesce(CASE WHEN NOT isnan(transit) THEN transit END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(transit) THEN transit END END) OVER ()) AS transit,
         coalesce(CASE WHEN NOT isnan(walk) THEN walk END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(walk) THEN walk END END) OVER ()) AS walk,
         coalesce(CASE WHEN NOT isnan(othertransp) THEN othertransp END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(othertransp) THEN othertransp END END) OVER ()) AS othertransp,
         coalesce(CASE WHEN NOT isnan(workathome) THEN workathome END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(workathome) THEN workathome END END) OVER ()) AS workathome,
         coalesce(CASE WHEN NOT isnan(meancommute) THEN meancommute END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(meancommute) THEN meancommute END END) OVER ()) AS meancommute,
         coalesce(CASE WHEN NOT isnan(employed) THEN employed END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(employed) THEN employed END END) OVER ()) AS employed,
         coalesce(CASE WHEN NOT isnan(privatework) THEN privatework END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(privatework) THEN privatework END END) OVER ()) AS privatework,
         coalesce(CASE WHEN NOT isnan(publicwork) THEN publicwork END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(publicwork) THEN publicwork END END) OVER ()) AS publicwork,
         coalesce(CASE WHEN NOT isnan(selfemployed) THEN selfemployed END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(selfemployed) THEN selfemployed END END) OVER ()) AS selfemployed,
         coalesce(CASE WHEN NOT isnan(familywork) THEN familywork END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(familywork) THEN familywork END END) OVER ()) AS familywork,
         coalesce(CASE WHEN NOT isnan(unemployment) THEN unemployment END, median(CASE WHEN split = 'train' THEN CASE WHEN NOT isnan(unemployment) THEN unemployment END END) OVER ()) AS unemployment
  FROM enc
),
stats AS (
  SELECT census_tract, relative_data_year, complaint_type, split, label,
         borough_bronx, avg(CASE WHEN split = 'train' THEN borough_bronx END) OVER () AS mu_borough_bronx, stddev_pop(CASE WHEN split = 'train' THEN borough_bronx END) OVER () AS sd_borough_bronx,
         borough_brooklyn, avg(CASE WHEN split = 'train' THEN borough_brooklyn END) OVER () AS mu_borough_brooklyn, stddev_pop(CASE WHEN split = 'train' THEN borough_brooklyn END) OVER () AS sd_borough_brooklyn,
         borough_manhattan, avg(CASE WHEN split = 'train' THEN borough_manhattan END) OVER () AS mu_borough_manhattan, stddev_pop(CASE WHEN split = 'train' THEN borough_manhattan END) OVER () AS sd_borough_manhattan,
         borough_queens, avg(CASE WHEN split = 'train' THEN borough_queens END) OVER () AS mu_borough_queens, stddev_pop(CASE WHEN split = 'train' THEN borough_queens END) OVER () AS sd_borough_queens,
         borough_staten_island, avg(CASE WHEN split = 'train' THEN borough_staten_island END) OVER () AS mu_borough_staten_island, stddev_pop(CASE WHEN split = 'train' THEN borough_staten_island END) OVER () AS sd_borough_staten_island,
         relative_data_year_m4, avg(CASE WHEN split = 'train' THEN relative_data_year_m4 END) OVER () AS mu_relative_data_year_m4, stddev_pop(CASE WHEN split = 'train' THEN relative_data_year_m4 END) OVER () AS sd_relative_data_year_m4,
         relative_data_year_m3, avg(CASE WHEN split = 'train' THEN relative_data_year_m3 END) OVER () AS mu_relative_data_year_m3, stddev_pop(CASE WHEN split = 'train' THEN relative_data_year_m3 END) OVER () AS sd_relative_data_year_m3,
         relative_data_year_m2, avg(CASE WHEN split = 'train' THEN relative_data_year_m2 END) OVER () AS mu_relative_data_year_m2, stddev_pop(CASE WHEN split = 'train' THEN relative_data_year_m2 END) OVER () AS sd_relative_data_year_m2,
         relative_data_year_m1, avg(CASE WHEN split = 'train' THEN relative_data_year_m1 END) OVER () AS mu_relative_data_year_m1, stddev_pop(CASE WHEN split = 'train' THEN relative_data_year_m1 END) OVER () AS sd_relative_data_year_m1,
         relative_data_year_0, avg(CASE WHEN split = 'train' THEN relative_data_year_0 END) OVER () AS mu_relative_data_year_0, stddev_pop(CASE WHEN split = 'train' THEN relative_data_year_0 END) OVER () AS sd_relative_data_year_0,
         complaint_type_FELONY, avg(CASE WHEN split = 'train' THEN complaint_type_FELONY END) OVER () AS mu_complaint_type_FELONY, stddev_pop(CASE WHEN split = 'train' THEN complaint_type_FELONY END) OVER () AS sd_complaint_type_FELONY,
         complaint_type_MISDEMEANOR, avg(CASE WHEN split = 'train' THEN complaint_type_MISDEMEANOR END) OVER () AS mu_complaint_type_MISDEMEANOR, stddev_pop(CASE WHEN split = 'train' THEN complaint_type_MISDEMEANOR END) OVER () AS sd_complaint_type_MISDEMEANOR,
         complaint_type_VIOLATION, avg(CASE WHEN split = 'train' THEN complaint_type_VIOLATION END) OVER () AS mu_complaint_type_VIOLATION, stddev_pop(CASE WHEN split = 'train' THEN complaint_type_VIOLATION END) OVER () AS sd_complaint_type_VIOLATION,
         annual_evictions_x_borough, avg(CASE WHEN split = 'train' THEN annual_evictions_x_borough END) OVER () AS mu_annual_evictions_x_borough, stddev_pop(CASE WHEN split = 'train' THEN annual_evictions_x_borough END) OVER () AS sd_annual_evictions_x_borough,
         annual_complaint_counts, avg(CASE WHEN split = 'train' THEN annual_complaint_counts END) OVER () AS mu_annual_complaint_counts, stddev_pop(CASE WHEN split = 'train' THEN annual_complaint_counts END) OVER () AS sd_annual_complaint_counts,
         annual_grad_n, avg(CASE WHEN split = 'train' THEN annual_grad_n END) OVER () AS mu_annual_grad_n, stddev_pop(CASE WHEN split = 'train' THEN annual_grad_n END) OVER () AS sd_annual_grad_n,
         annual_dropped_out_n, avg(CASE WHEN split = 'train' THEN annual_dropped_out_n END) OVER () AS mu_annual_dropped_out_n, stddev_pop(CASE WHEN split = 'train' THEN annual_dropped_out_n END) OVER () AS sd_annual_dropped_out_n,
         totalpop, avg(CASE WHEN split = 'train' THEN totalpop END) OVER () AS mu_totalpop, stddev_pop(CASE WHEN split = 'train' THEN totalpop END) OVER () AS sd_totalpop,
         men, avg(CASE WHEN split = 'train' THEN men END) OVER () AS mu_men, stddev_pop(CASE WHEN split = 'train' THEN men END) OVER () AS sd_men,
         women, avg(CASE WHEN split = 'train' THEN women END) OVER () AS mu_women, stddev_pop(CASE WHEN split = 'train' THEN women END) OVER () AS sd_women,
         hispanic, avg(CASE WHEN split = 'train' THEN hispanic END) OVER () AS mu_hispanic, stddev_pop(CASE WHEN split = 'train' THEN hispanic END) OVER () AS sd_hispanic,
         white, avg(CASE WHEN split = 'train' THEN white END) OVER () AS mu_white, stddev_pop(CASE WHEN split = 'train' THEN white END) OVER () AS sd_white,
         black, avg(CASE WHEN split = 'train' THEN black END) OVER () AS mu_black, stddev_pop(CASE WHEN split = 'train' THEN black END) OVER () AS sd_black,
         native, avg(CASE WHEN split = 'train' THEN native END) OVER () AS mu_native, stddev_pop(CASE WHEN split = 'train' THEN native END) OVER () AS sd_native,
         asian, avg(CASE WHEN split = 'train' THEN asian END) OVER () AS mu_asian, stddev_pop(CASE WHEN split = 'train' THEN asian END) OVER () AS sd_asian,
         citizen, avg(CASE WHEN split = 'train' THEN citizen END) OVER () AS mu_citizen, stddev_pop(CASE WHEN split = 'train' THEN citizen END) OVER () AS sd_citizen,
         income, avg(CASE WHEN split = 'train' THEN income END) OVER () AS mu_income, stddev_pop(CASE WHEN split = 'train' THEN income END) OVER () AS sd_income,
         incomeerr, avg(CASE WHEN split = 'train' THEN incomeerr END) OVER () AS mu_incomeerr, stddev_pop(CASE WHEN split = 'train' THEN incomeerr END) OVER () AS sd_incomeerr,
         incomepercap, avg(CASE WHEN split = 'train' THEN incomepercap END) OVER () AS mu_incomepercap, stddev_pop(CASE WHEN split = 'train' THEN incomepercap END) OVER () AS sd_incomepercap,
         incomepercaperr, avg(CASE WHEN split = 'train' THEN incomepercaperr END) OVER () AS mu_incomepercaperr, stddev_pop(CASE WHEN split = 'train' THEN incomepercaperr END) OVER () AS sd_incomepercaperr,
         professional, avg(CASE WHEN split = 'train' THEN professional END) OVER () AS mu_professional, stddev_pop(CASE WHEN split = 'train' THEN professional END) OVER () AS sd_professional,
         service, avg(CASE WHEN split = 'train' THEN service END) OVER () AS mu_service, stddev_pop(CASE WHEN split = 'train' THEN service END) OVER () AS sd_service,
         office, avg(CASE WHEN split = 'train' THEN office END) OVER () AS mu_office, stddev_pop(CASE WHEN split = 'train' THEN office END) OVER () AS sd_office,
         construction, avg(CASE WHEN split = 'train' THEN construction END) OVER () AS mu_construction, stddev_pop(CASE WHEN split = 'train' THEN construction END) OVER () AS sd_construction,
         production, avg(CASE WHEN split = 'train' THEN production END) OVER () AS mu_production, stddev_pop(CASE WHEN split = 'train' THEN production END) OVER () AS sd_production,
         drive, avg(CASE WHEN split = 'train' THEN drive END) OVER () AS mu_drive, stddev_pop(CASE WHEN split = 'train' THEN drive END) OVER () AS sd_drive,
         carpool, avg(CASE WHEN split = 'train' THEN carpool END) OVER () AS mu_carpool, stddev_pop(CASE WHEN split = 'train' THEN carpool END) OVER () AS sd_carpool,
         transit, avg(CASE WHEN split = 'train' THEN transit END) OVER () AS mu_transit, stddev_pop(CASE WHEN split = 'train' THEN transit END) OVER () AS sd_transit,
         walk, avg(CASE WHEN split = 'train' THEN walk END) OVER () AS mu_walk, stddev_pop(CASE WHEN split = 'train' THEN walk END) OVER () AS sd_walk,
         othertransp, avg(CASE WHEN split = 'train' THEN othertransp END) OVER () AS mu_othertransp, stddev_pop(CASE WHEN split = 'train' THEN othertransp END) OVER () AS sd_othertransp,
         workathome, avg(CASE WHEN split = 'train' THEN workathome END) OVER () AS mu_workathome, stddev_pop(CASE WHEN split = 'train' THEN workathome END) OVER () AS sd_workathome,
         meancommute, avg(CASE WHEN split = 'train' THEN meancommute END) OVER () AS mu_meancommute, stddev_pop(CASE WHEN split = 'train' THEN meancommute END) OVER () AS sd_meancommute,
         employed, avg(CASE WHEN split = 'train' THEN employed END) OVER () AS mu_employed, stddev_pop(CASE WHEN split = 'train' THEN employed END) OVER () AS sd_employed,
         privatework, avg(CASE WHEN split = 'train' THEN privatework END) OVER () AS mu_privatework, stddev_pop(CASE WHEN split = 'train' THEN privatework END) OVER () AS sd_privatework,
         publicwork, avg(CASE WHEN split = 'train' THEN publicwork END) OVER () AS mu_publicwork, stddev_pop(CASE WHEN split = 'train' THEN publicwork END) OVER () AS sd_publicwork,
         selfemployed, avg(CASE WHEN split = 'train' THEN selfemployed END) OVER () AS mu_selfemployed, stddev_pop(CASE WHEN split = 'train' THEN selfemployed END) OVER () AS sd_selfemployed,
         familywork, avg(CASE WHEN split = 'train' THEN familywork END) OVER () AS mu_familywork, stddev_pop(CASE WHEN split = 'train' THEN familywork END) OVER () AS sd_familywork,
         unemployment, avg(CASE WHEN split = 'train' THEN unemployment END) OVER () AS mu_unemployment, stddev_pop(CASE WHEN split = 'train' THEN unemployment END) OVER () AS sd_unemployment
  FROM filled
)
SELECT census_tract, relative_data_year, complaint_type, split, label,
       [CASE WHEN sd_borough_bronx > 0 THEN (borough_bronx - mu_borough_bronx) / sd_borough_bronx ELSE borough_bronx - mu_borough_bronx END,
         CASE WHEN sd_borough_brooklyn > 0 THEN (borough_brooklyn - mu_borough_brooklyn) / sd_borough_brooklyn ELSE borough_brooklyn - mu_borough_brooklyn END,
         CASE WHEN sd_borough_manhattan > 0 THEN (borough_manhattan - mu_borough_manhattan) / sd_borough_manhattan ELSE borough_manhattan - mu_borough_manhattan END,
         CASE WHEN sd_borough_queens > 0 THEN (borough_queens - mu_borough_queens) / sd_borough_queens ELSE borough_queens - mu_borough_queens END,
         CASE WHEN sd_borough_staten_island > 0 THEN (borough_staten_island - mu_borough_staten_island) / sd_borough_staten_island ELSE borough_staten_island - mu_borough_staten_island END,
         CASE WHEN sd_relative_data_year_m4 > 0 THEN (relative_data_year_m4 - mu_relative_data_year_m4) / sd_relative_data_year_m4 ELSE relative_data_year_m4 - mu_relative_data_year_m4 END,
         CASE WHEN sd_relative_data_year_m3 > 0 THEN (relative_data_year_m3 - mu_relative_data_year_m3) / sd_relative_data_year_m3 ELSE relative_data_year_m3 - mu_relative_data_year_m3 END,
         CASE WHEN sd_relative_data_year_m2 > 0 THEN (relative_data_year_m2 - mu_relative_data_year_m2) / sd_relative_data_year_m2 ELSE relative_data_year_m2 - mu_relative_data_year_m2 END,
         CASE WHEN sd_relative_data_year_m1 > 0 THEN (relative_data_year_m1 - mu_relative_data_year_m1) / sd_relative_data_year_m1 ELSE relative_data_year_m1 - mu_relative_data_year_m1 END,
         CASE WHEN sd_relative_data_year_0 > 0 THEN (relative_data_year_0 - mu_relative_data_year_0) / sd_relative_data_year_0 ELSE relative_data_year_0 - mu_relative_data_year_0 END,
         CASE WHEN sd_complaint_type_FELONY > 0 THEN (complaint_type_FELONY - mu_complaint_type_FELONY) / sd_complaint_type_FELONY ELSE complaint_type_FELONY - mu_complaint_type_FELONY END,
         CASE WHEN sd_complaint_type_MISDEMEANOR > 0 THEN (complaint_type_MISDEMEANOR - mu_complaint_type_MISDEMEANOR) / sd_complaint_type_MISDEMEANOR ELSE complaint_type_MISDEMEANOR - mu_complaint_type_MISDEMEANOR END,
         CASE WHEN sd_complaint_type_VIOLATION > 0 THEN (complaint_type_VIOLATION - mu_complaint_type_VIOLATION) / sd_complaint_type_VIOLATION ELSE complaint_type_VIOLATION - mu_complaint_type_VIOLATION END,
         CASE WHEN sd_annual_evictions_x_borough > 0 THEN (annual_evictions_x_borough - mu_annual_evictions_x_borough) / sd_annual_evictions_x_borough ELSE annual_evictions_x_borough - mu_annual_evictions_x_borough END,
         CASE WHEN sd_annual_complaint_counts > 0 THEN (annual_complaint_counts - mu_annual_complaint_counts) / sd_annual_complaint_counts ELSE annual_complaint_counts - mu_annual_complaint_counts END,
         CASE WHEN sd_annual_grad_n > 0 THEN (annual_grad_n - mu_annual_grad_n) / sd_annual_grad_n ELSE annual_grad_n - mu_annual_grad_n END,
         CASE WHEN sd_annual_dropped_out_n > 0 THEN (annual_dropped_out_n - mu_annual_dropped_out_n) / sd_annual_dropped_out_n ELSE annual_dropped_out_n - mu_annual_dropped_out_n END,
         CASE WHEN sd_totalpop > 0 THEN (totalpop - mu_totalpop) / sd_totalpop ELSE totalpop - mu_totalpop END,
         CASE WHEN sd_men > 0 THEN (men - mu_men) / sd_men ELSE men - mu_men END,
         CASE WHEN sd_women > 0 THEN (women - mu_women) / sd_women ELSE women - mu_women END,
         CASE WHEN sd_hispanic > 0 THEN (hispanic - mu_hispanic) / sd_hispanic ELSE hispanic - mu_hispanic END,
         CASE WHEN sd_white > 0 THEN (white - mu_white) / sd_white ELSE white - mu_white END,
         CASE WHEN sd_black > 0 THEN (black - mu_black) / sd_black ELSE black - mu_black END,
         CASE WHEN sd_native > 0 THEN (native - mu_native) / sd_native ELSE native - mu_native END,
         CASE WHEN sd_asian > 0 THEN (asian - mu_asian) / sd_asian ELSE asian - mu_asian END,
         CASE WHEN sd_citizen > 0 THEN (citizen - mu_citizen) / sd_citizen ELSE citizen - mu_citizen END,
         CASE WHEN sd_income > 0 THEN (income - mu_income) / sd_income ELSE income - mu_income END,
         CASE WHEN sd_incomeerr > 0 THEN (incomeerr - mu_incomeerr) / sd_incomeerr ELSE incomeerr - mu_incomeerr END,
         CASE WHEN sd_incomepercap > 0 THEN (incomepercap - mu_incomepercap) / sd_incomepercap ELSE incomepercap - mu_incomepercap END,
         CASE WHEN sd_incomepercaperr > 0 THEN (incomepercaperr - mu_incomepercaperr) / sd_incomepercaperr ELSE incomepercaperr - mu_incomepercaperr END,
         CASE WHEN sd_professional > 0 THEN (professional - mu_professional) / sd_professional ELSE professional - mu_professional END,
         CASE WHEN sd_service > 0 THEN (service - mu_service) / sd_service ELSE service - mu_service END,
         CASE WHEN sd_office > 0 THEN (office - mu_office) / sd_office ELSE office - mu_office END,
         CASE WHEN sd_construction > 0 THEN (construction - mu_construction) / sd_construction ELSE construction - mu_construction END,
         CASE WHEN sd_production > 0 THEN (production - mu_production) / sd_production ELSE production - mu_production END,
         CASE WHEN sd_drive > 0 THEN (drive - mu_drive) / sd_drive ELSE drive - mu_drive END,
         CASE WHEN sd_carpool > 0 THEN (carpool - mu_carpool) / sd_carpool ELSE carpool - mu_carpool END,
         CASE WHEN sd_transit > 0 THEN (transit - mu_transit) / sd_transit ELSE transit - mu_transit END,
         CASE WHEN sd_walk > 0 THEN (walk - mu_walk) / sd_walk ELSE walk - mu_walk END,
         CASE WHEN sd_othertransp > 0 THEN (othertransp - mu_othertransp) / sd_othertransp ELSE othertransp - mu_othertransp END,
         CASE WHEN sd_workathome > 0 THEN (workathome - mu_workathome) / sd_workathome ELSE workathome - mu_workathome END,
         CASE WHEN sd_meancommute > 0 THEN (meancommute - mu_meancommute) / sd_meancommute ELSE meancommute - mu_meancommute END,
         CASE WHEN sd_employed > 0 THEN (employed - mu_employed) / sd_employed ELSE employed - mu_employed END,
         CASE WHEN sd_privatework > 0 THEN (privatework - mu_privatework) / sd_privatework ELSE privatework - mu_privatework END,
         CASE WHEN sd_publicwork > 0 THEN (publicwork - mu_publicwork) / sd_publicwork ELSE publicwork - mu_publicwork END,
         CASE WHEN sd_selfemployed > 0 THEN (selfemployed - mu_selfemployed) / sd_selfemployed ELSE selfemployed - mu_selfemployed END,
         CASE WHEN sd_familywork > 0 THEN (familywork - mu_familywork) / sd_familywork ELSE familywork - mu_familywork END,
         CASE WHEN sd_unemployment > 0 THEN (unemployment - mu_unemployment) / sd_unemployment ELSE unemployment - mu_unemployment END]::DOUBLE[] AS features
FROM stats
