"""Declared schemas of the seven raw city sources.

Columns are in file order. Delimited sources bind columns by position, so
the order here is part of the format. Text sources keep every column as a
string; only ``census`` and ``census_block`` carry numeric types.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType


def _schema(spec: list[tuple[str, str]]) -> StructType:
    kinds = {"string": StringType(), "int": IntegerType(), "double": DoubleType()}
    return StructType([StructField(name, kinds[kind], True) for name, kind in spec])


def _text(names: str) -> StructType:
    return _schema([(name, "string") for name in names.split()])


# Census tract measures: identifiers, population counts, percentages and income.
CENSUS = _schema([
    ("censustract", "string"), ("county", "string"), ("borough", "string"),
    ("totalpop", "int"), ("men", "int"), ("women", "int"),
    ("hispanic", "double"), ("white", "double"), ("black", "double"),
    ("native", "double"), ("asian", "double"),
    ("citizen", "int"), ("income", "int"), ("incomeerr", "int"),
    ("incomepercap", "int"), ("incomepercaperr", "int"),
    ("poverty", "double"), ("childpoverty", "double"), ("professional", "double"),
    ("service", "double"), ("office", "double"), ("construction", "double"),
    ("production", "double"), ("drive", "double"), ("carpool", "double"),
    ("transit", "double"), ("walk", "double"), ("othertransp", "double"),
    ("workathome", "double"), ("meancommute", "double"),
    ("employed", "int"),
    ("privatework", "double"), ("publicwork", "double"), ("selfemployed", "double"),
    ("familywork", "double"), ("unemployment", "double"),
])

# One sampled coordinate inside a census block.
CENSUS_BLOCK = _schema([
    ("latitude", "double"), ("longitude", "double"),
    ("blockCode", "string"), ("county", "string"),
])

EVICTIONS = _text(
    "court_index_number docket_number eviction_address eviction_apartment_number "
    "executed_date marshal_first_name marshal_last_name residential_or_commercial "
    "borough eviction_postcode ejectment eviction_or_legal_possession latitude "
    "longitude community_board council_district census_tract bin bbl nta")

CRIME = _text(
    "cmplnt_num cmplnt_fr_dt cmplnt_fr_tm cmplnt_to_dt cmplnt_to_tm addr_pct_cd "
    "rpt_dt ky_cd ofns_desc pd_cd pd_desc crm_atpt_cptd_cd law_cat_cd borough "
    "loc_of_occur_desc prem_typ_desc juris_desc jurisdiction_code parks_nm "
    "hadevelopt housing_psa x_coord_cd y_coord_cd susp_age_group susp_race "
    "susp_sex transit_district latitude longitude lat_lon patrol_boro "
    "station_name vic_age_group vic_race vic_sex")

GRAD_OUTCOMES = _text(
    "demographic dbn school_name cohort total_cohort total_grads_n "
    "total_grads_perc_cohort total_regents_n total_regents_perc_cohort "
    "total_regents_perc_grads advanced_regents_n advanced_regents_perc_cohort "
    "advanced_regents_perc_grads regents_wo_advanced_n "
    "regents_wo_advanced_perc_cohort regents_wo_advanced_perc_grads local_n "
    "local_perc_cohort local_perc_grads still_enrolled_n "
    "still_enrolled_perc_cohort dropped_out_n dropped_out_perc_cohort")

HS_INFO = _text(
    "dbn school_name borough building_code phone_number fax_number "
    "grade_span_min grade_span_max expgrade_span_min expgrade_span_max bus "
    "subway primary_address_line_1 city state_code postcode website "
    "total_students campus_name school_type overview_paragraph "
    "program_highlights language_classes advancedplacement_courses "
    "online_ap_courses online_language_courses extracurricular_activities "
    "psal_sports_boys psal_sports_girls psal_sports_coed school_sports "
    "partner_cbo partner_hospital partner_highered partner_cultural "
    "partner_nonprofit partner_corporate partner_financial partner_other "
    "addtl_info1 addtl_info2 start_time end_time se_services ell_programs "
    "school_accessibility_description number_programs priority01 priority02 "
    "priority03 priority04 priority05 priority06 priority07 priority08 "
    "priority09 priority10 location_1 community_board council_district "
    "census_tract bin bbl nta")

JOBS = _text(
    "job_id agency posting_type num_of_positions business_title "
    "civil_service_title title_classification title_code_no level job_category "
    "fulltime_or_parttime_indicator career_level salary_range_from "
    "salary_range_to salary_frequency work_location division_or_work_unit "
    "job_description minimum_qual_requirements preferred_skills "
    "additional_information to_apply hours_or_shift work_location_1 "
    "recruitment_contact residency_requirement posting_date post_until "
    "posting_updated process_date")

SOURCES: dict[str, StructType] = {
    "census": CENSUS,
    "census_block": CENSUS_BLOCK,
    "crime": CRIME,
    "evictions": EVICTIONS,
    "grad_outcomes": GRAD_OUTCOMES,
    "hs_info": HS_INFO,
    "jobs": JOBS,
}

# The 33 numeric census measures, totalpop to unemployment, in file order.
CENSUS_MEASURES = [f.name for f in CENSUS.fields[3:]]
