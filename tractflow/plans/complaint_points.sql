-- Distinct complaint coordinates and '<year> - <category>' labels from 2017 on, with counts.
SELECT latitude, longitude, label, CAST(count(*) AS BIGINT) AS complaint_count
FROM (SELECT latitude, longitude, yr, CAST(yr AS VARCHAR) || ' - ' || category AS label
      FROM (SELECT CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
             CAST(year(CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(cmplnt_fr_dt, '%m/%d/%Y') END) AS INTEGER) AS yr, NULLIF(law_cat_cd, '') AS category FROM crime))
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND yr >= 2017
GROUP BY ALL
