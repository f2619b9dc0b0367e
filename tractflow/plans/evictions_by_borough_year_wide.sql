-- Borough eviction counts pivoted to one column per relative year (-4 to 0); missing cells are 0.
WITH dated AS (
  SELECT NULLIF(lower(borough), '') AS borough,
         CAST(year(CASE WHEN regexp_full_match(executed_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        THEN try_strptime(executed_date, '%m/%d/%Y') END) AS INTEGER) - 2022 AS r
  FROM evictions
)
SELECT borough,
       CAST(count(*) FILTER (WHERE r = -4) AS BIGINT) AS annual_evictions_x_borough_m4,
       CAST(count(*) FILTER (WHERE r = -3) AS BIGINT) AS annual_evictions_x_borough_m3,
       CAST(count(*) FILTER (WHERE r = -2) AS BIGINT) AS annual_evictions_x_borough_m2,
       CAST(count(*) FILTER (WHERE r = -1) AS BIGINT) AS annual_evictions_x_borough_m1,
       CAST(count(*) FILTER (WHERE r = 0) AS BIGINT) AS annual_evictions_x_borough_0
FROM dated
WHERE borough IS NOT NULL AND r BETWEEN -4 AND 0
GROUP BY borough
