-- Borough complaint counts pivoted to one column per listed '<year> - <category>' label; missing cells are 0.
WITH labelled AS (
  SELECT NULLIF(lower(borough), '') AS borough,
         CAST(CAST(year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(cmplnt_fr_dt, '%m/%d/%Y') END) AS INTEGER) AS VARCHAR) || ' - ' || NULLIF(law_cat_cd, '') AS label
  FROM crime
)
SELECT borough,
       CAST(count(*) FILTER (WHERE label = '2017 - FELONY') AS BIGINT) AS annual_complaint_counts_2017_FELONY,
       CAST(count(*) FILTER (WHERE label = '2017 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2017_MISDEMEANOR,
       CAST(count(*) FILTER (WHERE label = '2017 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2017_VIOLATION,
       CAST(count(*) FILTER (WHERE label = '2018 - FELONY') AS BIGINT) AS annual_complaint_counts_2018_FELONY,
       CAST(count(*) FILTER (WHERE label = '2018 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2018_MISDEMEANOR,
       CAST(count(*) FILTER (WHERE label = '2018 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2018_VIOLATION,
       CAST(count(*) FILTER (WHERE label = '2019 - FELONY') AS BIGINT) AS annual_complaint_counts_2019_FELONY,
       CAST(count(*) FILTER (WHERE label = '2019 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2019_MISDEMEANOR,
       CAST(count(*) FILTER (WHERE label = '2019 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2019_VIOLATION,
       CAST(count(*) FILTER (WHERE label = '2020 - FELONY') AS BIGINT) AS annual_complaint_counts_2020_FELONY,
       CAST(count(*) FILTER (WHERE label = '2020 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2020_MISDEMEANOR,
       CAST(count(*) FILTER (WHERE label = '2020 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2020_VIOLATION,
       CAST(count(*) FILTER (WHERE label = '2021 - FELONY') AS BIGINT) AS annual_complaint_counts_2021_FELONY,
       CAST(count(*) FILTER (WHERE label = '2021 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2021_MISDEMEANOR,
       CAST(count(*) FILTER (WHERE label = '2021 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2021_VIOLATION,
       CAST(count(*) FILTER (WHERE label = '2022 - FELONY') AS BIGINT) AS annual_complaint_counts_2022_FELONY,
       CAST(count(*) FILTER (WHERE label = '2022 - MISDEMEANOR') AS BIGINT) AS annual_complaint_counts_2022_MISDEMEANOR,
       CAST(count(*) FILTER (WHERE label = '2022 - VIOLATION') AS BIGINT) AS annual_complaint_counts_2022_VIOLATION
FROM labelled
WHERE borough IS NOT NULL AND label IN ('2017 - FELONY', '2017 - MISDEMEANOR', '2017 - VIOLATION', '2018 - FELONY', '2018 - MISDEMEANOR', '2018 - VIOLATION', '2019 - FELONY', '2019 - MISDEMEANOR', '2019 - VIOLATION', '2020 - FELONY', '2020 - MISDEMEANOR', '2020 - VIOLATION', '2021 - FELONY', '2021 - MISDEMEANOR', '2021 - VIOLATION', '2022 - FELONY', '2022 - MISDEMEANOR', '2022 - VIOLATION')
GROUP BY borough
