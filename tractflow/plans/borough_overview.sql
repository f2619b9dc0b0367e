-- Population, child poverty, complaint and eviction rates, graduation share and advertised city jobs per borough.
WITH people AS (
  SELECT lower(borough) AS borough, sum(totalpop) AS population,
         sum(childpoverty * totalpop) FILTER (WHERE NOT isnan(childpoverty)) AS poor,
         sum(totalpop) FILTER (WHERE childpoverty IS NOT NULL AND NOT isnan(childpoverty)) AS known
  FROM census GROUP BY 1
),
complaints AS (
  SELECT lower(borough) AS borough, count(*) AS n FROM crime
  WHERE year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(cmplnt_fr_dt, '%m/%d/%Y') AS DATE) END) BETWEEN 2017 AND 2021 GROUP BY 1
),
evicted AS (
  SELECT lower(borough) AS borough, count(*) AS n FROM evictions
  WHERE year(CASE WHEN regexp_full_match(executed_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(executed_date, '%m/%d/%Y') AS DATE) END) BETWEEN 2018 AND 2022 GROUP BY 1
),
outcomes AS (
  SELECT lower(h.borough) AS borough,
         coalesce(sum(CASE WHEN regexp_full_match(g.total_grads_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(g.total_grads_n AS DOUBLE) END), 0) AS graduates,
         coalesce(sum(CASE WHEN regexp_full_match(g.dropped_out_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(g.dropped_out_n AS DOUBLE) END), 0) AS dropouts
  FROM grad_outcomes g JOIN hs_info h ON g.dbn = h.dbn
  WHERE g.total_grads_n <> 's' AND regexp_full_match(g.cohort, '[+-]?[0-9]+') AND TRY_CAST(g.cohort AS INTEGER) BETWEEN 2002 AND 2006
  GROUP BY 1
),
positions AS (
  SELECT borough, sum(n) AS n FROM (
    SELECT lower(trim(string_split(work_location, ',')[-1])) AS borough, job_id,
           max(CASE WHEN regexp_full_match(num_of_positions, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(num_of_positions AS INTEGER), 0) ELSE 0 END) AS n
    FROM jobs GROUP BY 1, 2) GROUP BY 1
)
SELECT p.borough, CAST(p.population AS BIGINT) AS population, CASE WHEN p.known > 0 THEN p.poor / p.known END AS child_poverty,
       CASE WHEN p.population > 0 THEN 1000.0 * coalesce(k.n, 0) / p.population END AS complaints_per_1000,
       CASE WHEN p.population > 0 THEN 1000.0 * coalesce(e.n, 0) / p.population END AS evictions_per_1000,
       CASE WHEN o.graduates + o.dropouts <> 0 THEN o.graduates / (o.graduates + o.dropouts) END AS graduation_share,
       CAST(coalesce(j.n, 0) AS BIGINT) AS advertised_positions
FROM people p LEFT JOIN complaints k USING (borough) LEFT JOIN evicted e USING (borough)
LEFT JOIN outcomes o USING (borough) LEFT JOIN positions j USING (borough)
