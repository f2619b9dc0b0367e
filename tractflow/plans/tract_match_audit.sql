-- Evictions per borough by whether the tract boxes that hold them include the recorded tract.
WITH boxes AS (
  SELECT substr(blockCode, 1, 11) AS census_tract,
         min(CASE WHEN NOT isnan(latitude) THEN latitude END) AS min_lat,
         max(CASE WHEN NOT isnan(latitude) THEN latitude END) AS max_lat,
         min(CASE WHEN NOT isnan(longitude) THEN longitude END) AS min_long,
         max(CASE WHEN NOT isnan(longitude) THEN longitude END) AS max_long
  FROM census_block GROUP BY 1
),
p AS (
  SELECT row_number() OVER () AS id, lower(borough) AS borough,
         CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
         '36' || CASE lower(borough) WHEN 'bronx' THEN '005' WHEN 'brooklyn' THEN '047' WHEN 'manhattan' THEN '061'
                      WHEN 'queens' THEN '081' WHEN 'staten island' THEN '085' END
              || CASE WHEN regexp_full_match(census_tract, '[0-9]{1,6}') THEN lpad(census_tract, 6, '0') END AS own
  FROM evictions
),
matched AS (
  SELECT p.id, p.borough, p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND p.own IS NOT NULL AS located,
         count(b.census_tract) AS boxes, count(*) FILTER (WHERE b.census_tract = p.own) AS own
  FROM p LEFT JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_long AND b.max_long
  GROUP BY ALL
)
SELECT borough, CAST(count(*) AS BIGINT) AS evictions,
       CAST(count(*) FILTER (WHERE NOT located) AS BIGINT) AS not_located,
       CAST(count(*) FILTER (WHERE located AND own = 1 AND boxes = 1) AS BIGINT) AS own_box_only,
       CAST(count(*) FILTER (WHERE located AND own = 1 AND boxes > 1) AS BIGINT) AS own_and_other_boxes,
       CAST(count(*) FILTER (WHERE located AND own = 0 AND boxes > 0) AS BIGINT) AS other_boxes_only,
       CAST(count(*) FILTER (WHERE located AND boxes = 0) AS BIGINT) AS no_box
FROM matched GROUP BY borough
