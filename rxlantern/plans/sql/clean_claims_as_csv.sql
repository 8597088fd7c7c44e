-- uses: clean_claims
SELECT * REPLACE (
    nullif(last_name, '') AS last_name, nullif(first_name, '') AS first_name,
    nullif(state, '') AS state, nullif(drug_name, '') AS drug_name,
    nullif(drug_type, '') AS drug_type)
FROM clean_claims
