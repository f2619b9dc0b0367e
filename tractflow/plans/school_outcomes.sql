-- Outcome rows joined to their school, for schools with a known census tract, ordered by tract.
SELECT g.dbn, g.school_name, g.cohort, g.total_grads_n, g.dropped_out_n,
       h.borough, h.census_tract, h.bin
FROM grad_outcomes g JOIN hs_info h ON g.dbn = h.dbn
WHERE h.census_tract IS NOT NULL AND h.census_tract <> ''
ORDER BY h.census_tract
