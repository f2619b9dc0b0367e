-- Tracts with a known child-poverty label: id, lower-cased borough and the 33 measures.
SELECT censustract AS census_tract, lower(borough) AS borough,
       totalpop, men, women, hispanic, white, black, native, asian, citizen, income, incomeerr,
       incomepercap, incomepercaperr, poverty, childpoverty, professional, service, office,
       construction, production, drive, carpool, transit, walk, othertransp, workathome,
       meancommute, employed, privatework, publicwork, selfemployed, familywork, unemployment
FROM census
WHERE childpoverty IS NOT NULL AND NOT isnan(childpoverty)
