-- Borough graduation sums pivoted to two measures times five relative years; missing or NULL cells are 0.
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
