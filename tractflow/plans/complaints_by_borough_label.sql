-- Complaints per borough and '<year> - <category>' label from 2017 on.
WITH dated AS (
  SELECT NULLIF(lower(borough), '') AS borough, NULLIF(law_cat_cd, '') AS category,
         CAST(year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        THEN try_strptime(cmplnt_fr_dt, '%m/%d/%Y') END) AS INTEGER) AS yr
  FROM crime
)
SELECT borough, CAST(yr AS VARCHAR) || ' - ' || category AS year_w_complaint,
       CAST(count(*) AS BIGINT) AS annual_complaint_counts
FROM dated
WHERE yr >= 2017
GROUP BY ALL
