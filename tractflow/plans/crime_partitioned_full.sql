-- Every complaint with the partition columns last; blank partition values read as NULL.
SELECT cmplnt_num, cmplnt_fr_dt, cmplnt_fr_tm, cmplnt_to_dt, cmplnt_to_tm, addr_pct_cd, rpt_dt, ky_cd, ofns_desc, pd_cd, pd_desc, crm_atpt_cptd_cd, loc_of_occur_desc, prem_typ_desc, juris_desc, jurisdiction_code, parks_nm, hadevelopt, housing_psa, x_coord_cd, y_coord_cd, susp_age_group, susp_race, susp_sex, transit_district, latitude, longitude, lat_lon, patrol_boro, station_name, vic_age_group, vic_race, vic_sex, NULLIF(law_cat_cd, '') AS law_cat_cd, NULLIF(borough, '') AS borough
FROM crime
