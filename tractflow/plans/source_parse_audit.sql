-- Blank, unparseable and parsed counts of each parsed source column.
SELECT 'crime' AS table_name, 'cmplnt_fr_dt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (cmplnt_fr_dt IS NULL OR cmplnt_fr_dt = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (cmplnt_fr_dt IS NULL OR cmplnt_fr_dt = '') AND NOT coalesce((regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(cmplnt_fr_dt, '%m/%d/%Y') IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (cmplnt_fr_dt IS NULL OR cmplnt_fr_dt = '') AND coalesce((regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(cmplnt_fr_dt, '%m/%d/%Y') IS NOT NULL), false)) AS BIGINT) AS parsed
FROM crime
UNION ALL
SELECT 'crime' AS table_name, 'rpt_dt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (rpt_dt IS NULL OR rpt_dt = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (rpt_dt IS NULL OR rpt_dt = '') AND NOT coalesce((regexp_full_match(rpt_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(rpt_dt, '%m/%d/%Y') IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (rpt_dt IS NULL OR rpt_dt = '') AND coalesce((regexp_full_match(rpt_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(rpt_dt, '%m/%d/%Y') IS NOT NULL), false)) AS BIGINT) AS parsed
FROM crime
UNION ALL
SELECT 'crime' AS table_name, 'latitude' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (latitude IS NULL OR latitude = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (latitude IS NULL OR latitude = '') AND NOT coalesce((regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(latitude AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (latitude IS NULL OR latitude = '') AND coalesce((regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(latitude AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS parsed
FROM crime
UNION ALL
SELECT 'crime' AS table_name, 'longitude' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (longitude IS NULL OR longitude = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (longitude IS NULL OR longitude = '') AND NOT coalesce((regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(longitude AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (longitude IS NULL OR longitude = '') AND coalesce((regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(longitude AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS parsed
FROM crime
UNION ALL
SELECT 'evictions' AS table_name, 'executed_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (executed_date IS NULL OR executed_date = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (executed_date IS NULL OR executed_date = '') AND NOT coalesce((regexp_full_match(executed_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(executed_date, '%m/%d/%Y') IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (executed_date IS NULL OR executed_date = '') AND coalesce((regexp_full_match(executed_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(executed_date, '%m/%d/%Y') IS NOT NULL), false)) AS BIGINT) AS parsed
FROM evictions
UNION ALL
SELECT 'evictions' AS table_name, 'latitude' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (latitude IS NULL OR latitude = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (latitude IS NULL OR latitude = '') AND NOT coalesce((regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(latitude AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (latitude IS NULL OR latitude = '') AND coalesce((regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(latitude AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS parsed
FROM evictions
UNION ALL
SELECT 'evictions' AS table_name, 'longitude' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (longitude IS NULL OR longitude = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (longitude IS NULL OR longitude = '') AND NOT coalesce((regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(longitude AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (longitude IS NULL OR longitude = '') AND coalesce((regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(longitude AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS parsed
FROM evictions
UNION ALL
SELECT 'grad_outcomes' AS table_name, 'total_grads_n' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (total_grads_n IS NULL OR total_grads_n = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (total_grads_n IS NULL OR total_grads_n = '') AND NOT coalesce((regexp_full_match(total_grads_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(total_grads_n AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (total_grads_n IS NULL OR total_grads_n = '') AND coalesce((regexp_full_match(total_grads_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(total_grads_n AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS parsed
FROM grad_outcomes
UNION ALL
SELECT 'grad_outcomes' AS table_name, 'dropped_out_n' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (dropped_out_n IS NULL OR dropped_out_n = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (dropped_out_n IS NULL OR dropped_out_n = '') AND NOT coalesce((regexp_full_match(dropped_out_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(dropped_out_n AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (dropped_out_n IS NULL OR dropped_out_n = '') AND coalesce((regexp_full_match(dropped_out_n, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(dropped_out_n AS DOUBLE) IS NOT NULL), false)) AS BIGINT) AS parsed
FROM grad_outcomes
UNION ALL
SELECT 'grad_outcomes' AS table_name, 'cohort' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (cohort IS NULL OR cohort = '')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT (cohort IS NULL OR cohort = '') AND NOT coalesce((regexp_full_match(cohort, '[+-]?[0-9]+') AND TRY_CAST(cohort AS INTEGER) IS NOT NULL), false)) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE NOT (cohort IS NULL OR cohort = '') AND coalesce((regexp_full_match(cohort, '[+-]?[0-9]+') AND TRY_CAST(cohort AS INTEGER) IS NOT NULL), false)) AS BIGINT) AS parsed
FROM grad_outcomes
