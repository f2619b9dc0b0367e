-- The latest version of every complaint with typed dates and coordinates, and its number of versions.
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY cmplnt_num) AS versions,
         row_number() OVER (PARTITION BY cmplnt_num ORDER BY
           CASE WHEN regexp_full_match(rpt_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(rpt_dt, '%m/%d/%Y') AS DATE) END DESC NULLS LAST,
           cmplnt_num DESC NULLS LAST, cmplnt_fr_dt DESC NULLS LAST, cmplnt_fr_tm DESC NULLS LAST, cmplnt_to_dt DESC NULLS LAST, cmplnt_to_tm DESC NULLS LAST, addr_pct_cd DESC NULLS LAST, rpt_dt DESC NULLS LAST, ky_cd DESC NULLS LAST, ofns_desc DESC NULLS LAST, pd_cd DESC NULLS LAST, pd_desc DESC NULLS LAST, crm_atpt_cptd_cd DESC NULLS LAST, law_cat_cd DESC NULLS LAST, borough DESC NULLS LAST, loc_of_occur_desc DESC NULLS LAST, prem_typ_desc DESC NULLS LAST, juris_desc DESC NULLS LAST, jurisdiction_code DESC NULLS LAST, parks_nm DESC NULLS LAST, hadevelopt DESC NULLS LAST, housing_psa DESC NULLS LAST, x_coord_cd DESC NULLS LAST, y_coord_cd DESC NULLS LAST, susp_age_group DESC NULLS LAST, susp_race DESC NULLS LAST, susp_sex DESC NULLS LAST, transit_district DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, lat_lon DESC NULLS LAST, patrol_boro DESC NULLS LAST, station_name DESC NULLS LAST, vic_age_group DESC NULLS LAST, vic_race DESC NULLS LAST, vic_sex DESC NULLS LAST) AS place
  FROM crime
)
SELECT NULLIF(cmplnt_num, '') AS cmplnt_num,
       CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(cmplnt_fr_dt, '%m/%d/%Y') AS DATE) END AS cmplnt_fr_dt,
       NULLIF(cmplnt_fr_tm, '') AS cmplnt_fr_tm,
       CASE WHEN regexp_full_match(cmplnt_to_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(cmplnt_to_dt, '%m/%d/%Y') AS DATE) END AS cmplnt_to_dt,
       NULLIF(cmplnt_to_tm, '') AS cmplnt_to_tm,
       NULLIF(addr_pct_cd, '') AS addr_pct_cd,
       CASE WHEN regexp_full_match(rpt_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(rpt_dt, '%m/%d/%Y') AS DATE) END AS rpt_dt,
       NULLIF(ky_cd, '') AS ky_cd,
       NULLIF(ofns_desc, '') AS ofns_desc,
       NULLIF(pd_cd, '') AS pd_cd,
       NULLIF(pd_desc, '') AS pd_desc,
       NULLIF(crm_atpt_cptd_cd, '') AS crm_atpt_cptd_cd,
       NULLIF(law_cat_cd, '') AS law_cat_cd,
       NULLIF(borough, '') AS borough,
       NULLIF(loc_of_occur_desc, '') AS loc_of_occur_desc,
       NULLIF(prem_typ_desc, '') AS prem_typ_desc,
       NULLIF(juris_desc, '') AS juris_desc,
       NULLIF(jurisdiction_code, '') AS jurisdiction_code,
       NULLIF(parks_nm, '') AS parks_nm,
       NULLIF(hadevelopt, '') AS hadevelopt,
       NULLIF(housing_psa, '') AS housing_psa,
       NULLIF(x_coord_cd, '') AS x_coord_cd,
       NULLIF(y_coord_cd, '') AS y_coord_cd,
       NULLIF(susp_age_group, '') AS susp_age_group,
       NULLIF(susp_race, '') AS susp_race,
       NULLIF(susp_sex, '') AS susp_sex,
       NULLIF(transit_district, '') AS transit_district,
       CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
       NULLIF(lat_lon, '') AS lat_lon,
       NULLIF(patrol_boro, '') AS patrol_boro,
       NULLIF(station_name, '') AS station_name,
       NULLIF(vic_age_group, '') AS vic_age_group,
       NULLIF(vic_race, '') AS vic_race,
       NULLIF(vic_sex, '') AS vic_sex,
       CAST(versions AS BIGINT) AS versions
FROM ranked WHERE place = 1
