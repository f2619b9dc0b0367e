-- Row count, declared column count and probe match count of each raw source.
SELECT 'census' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 36 AS column_count, CAST(count(*) FILTER (WHERE coalesce(borough = 'Bronx', false)) AS BIGINT) AS probe_count FROM census
UNION ALL
SELECT 'census_block' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 4 AS column_count, CAST(count(*) FILTER (WHERE coalesce(true, false)) AS BIGINT) AS probe_count FROM census_block
UNION ALL
SELECT 'crime' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 35 AS column_count, CAST(count(*) FILTER (WHERE coalesce(lower(law_cat_cd) = 'misdemeanor' AND lower(borough) = 'bronx', false)) AS BIGINT) AS probe_count FROM crime
UNION ALL
SELECT 'evictions' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 20 AS column_count, CAST(count(*) FILTER (WHERE coalesce(borough = 'BRONX', false)) AS BIGINT) AS probe_count FROM evictions
UNION ALL
SELECT 'grad_outcomes' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 23 AS column_count, CAST(count(*) FILTER (WHERE coalesce(dbn = '01M448', false)) AS BIGINT) AS probe_count FROM grad_outcomes
UNION ALL
SELECT 'hs_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 64 AS column_count, CAST(count(*) FILTER (WHERE coalesce(dbn = '01M448', false)) AS BIGINT) AS probe_count FROM hs_info
UNION ALL
SELECT 'jobs' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 30 AS column_count, CAST(count(*) FILTER (WHERE coalesce(contains(agency, 'HOUSING'), false)) AS BIGINT) AS probe_count FROM jobs
