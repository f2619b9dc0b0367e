-- Row count, declared column count, probe match count and characters in all text columns of each raw source.
SELECT 'census' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 36 AS column_count, CAST(count(*) FILTER (WHERE coalesce(borough = 'Bronx', false)) AS BIGINT) AS probe_count, CAST((SELECT coalesce(sum(length(value)), 0) FROM (UNPIVOT (SELECT censustract, county, borough FROM census) ON COLUMNS(*) INTO NAME field VALUE value)) AS BIGINT) AS text_length FROM census
UNION ALL
SELECT 'census_block' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 4 AS column_count, CAST(count(*) FILTER (WHERE coalesce(true, false)) AS BIGINT) AS probe_count, CAST((SELECT coalesce(sum(length(value)), 0) FROM (UNPIVOT (SELECT blockCode, county FROM census_block) ON COLUMNS(*) INTO NAME field VALUE value)) AS BIGINT) AS text_length FROM census_block
UNION ALL
SELECT 'crime' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 35 AS column_count, CAST(count(*) FILTER (WHERE coalesce(lower(law_cat_cd) = 'misdemeanor' AND lower(borough) = 'bronx', false)) AS BIGINT) AS probe_count, CAST((SELECT coalesce(sum(length(value)), 0) FROM (UNPIVOT crime ON COLUMNS(*) INTO NAME field VALUE value)) AS BIGINT) AS text_length FROM crime
UNION ALL
SELECT 'evictions' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 20 AS column_count, CAST(count(*) FILTER (WHERE coalesce(borough = 'BRONX', false)) AS BIGINT) AS probe_count, CAST((SELECT coalesce(sum(length(value)), 0) FROM (UNPIVOT evictions ON COLUMNS(*) INTO NAME field VALUE value)) AS BIGINT) AS text_length FROM evictions
UNION ALL
SELECT 'grad_outcomes' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 23 AS column_count, CAST(count(*) FILTER (WHERE coalesce(dbn = '01M448', false)) AS BIGINT) AS probe_count, CAST((SELECT coalesce(sum(length(value)), 0) FROM (UNPIVOT grad_outcomes ON COLUMNS(*) INTO NAME field VALUE value)) AS BIGINT) AS text_length FROM grad_outcomes
UNION ALL
SELECT 'hs_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 64 AS column_count, CAST(count(*) FILTER (WHERE coalesce(dbn = '01M448', false)) AS BIGINT) AS probe_count, CAST((SELECT coalesce(sum(length(value)), 0) FROM (UNPIVOT hs_info ON COLUMNS(*) INTO NAME field VALUE value)) AS BIGINT) AS text_length FROM hs_info
UNION ALL
SELECT 'jobs' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 30 AS column_count, CAST(count(*) FILTER (WHERE coalesce(contains(agency, 'HOUSING'), false)) AS BIGINT) AS probe_count, CAST((SELECT coalesce(sum(length(value)), 0) FROM (UNPIVOT jobs ON COLUMNS(*) INTO NAME field VALUE value)) AS BIGINT) AS text_length FROM jobs
