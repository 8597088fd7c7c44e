-- uses: clean_claims
SELECT count(*) AS clean_rows, count(DISTINCT npi) AS prescribers,
       count(DISTINCT specialty) AS specialties,
       count(*) FILTER (specialty = 'Unknown') AS unknown_specialty_rows
FROM clean_claims
