-- Evictions per borough and year relative to 2022, executed 2018 to 2022.
WITH dated AS (
  SELECT NULLIF(lower(borough), '') AS borough,
         CAST(year(CASE WHEN regexp_full_match(executed_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        THEN try_strptime(executed_date, '%m/%d/%Y') END) AS INTEGER) AS yr
  FROM evictions
)
SELECT borough, CAST(yr - 2022 AS INTEGER) AS relative_data_year,
       CAST(count(*) AS BIGINT) AS annual_evictions_x_borough
FROM dated
WHERE yr BETWEEN 2018 AND 2022
GROUP BY ALL
