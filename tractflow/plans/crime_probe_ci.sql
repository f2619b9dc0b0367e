-- Complaints whose category and borough equal 'misdemeanor' and 'bronx', ignoring case.
SELECT * FROM crime WHERE lower(law_cat_cd) = lower('misdemeanor') AND lower(borough) = lower('bronx')
