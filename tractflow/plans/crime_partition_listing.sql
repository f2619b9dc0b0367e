-- Rows of the 2% keyed complaint sample per (category, borough) partition.
SELECT NULLIF(law_cat_cd, '') AS law_cat_cd, NULLIF(borough, '') AS borough, CAST(count(*) AS BIGINT) AS rows
FROM crime
WHERE CAST(('0x' || substr(md5('0:' || cmplnt_num), 1, 8)) AS BIGINT) / 4294967296.0 < 0.02
GROUP BY ALL
