-- Complaints per borough, year relative to 2021 and offense category, 2017 to 2021.
WITH dated AS (
  SELECT NULLIF(lower(borough), '') AS borough, NULLIF(law_cat_cd, '') AS complaint_type,
         CAST(year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        THEN try_strptime(cmplnt_fr_dt, '%m/%d/%Y') END) AS INTEGER) AS yr
  FROM crime
)
SELECT borough, CAST(yr - 2021 AS INTEGER) AS relative_data_year, complaint_type,
       CAST(count(*) AS BIGINT) AS annual_complaint_counts
FROM dated
WHERE yr BETWEEN 2017 AND 2021
GROUP BY ALL
