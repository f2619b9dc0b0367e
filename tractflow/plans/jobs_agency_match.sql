-- Job postings whose agency contains 'HOUSING' (case-sensitive).
SELECT * FROM jobs WHERE contains(agency, 'HOUSING')
