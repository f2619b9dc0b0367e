-- Graduates and dropouts per school borough and cohort relative to 2006, cohorts 2002 to 2006.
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
