-- Fold h('42', key) mod 5 for each training row of the stratified split.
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
)
SELECT census_tract, relative_data_year, complaint_type,
       CAST(CAST(('0x' || substr(md5('42:' || k), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM split WHERE split = 'train'
