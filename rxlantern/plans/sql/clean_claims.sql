-- uses: valid_claims, fill_first_name, assign_territory, impute_specialty, normalize_drug
SELECT row_id, npi, nppes_provider_last_org_name AS last_name, first_name,
       v.nppes_provider_state AS state, territory, specialty, d.drug_name, drug_type, year,
       total_claim_count, total_drug_cost, bene_count
FROM valid_claims v
JOIN fill_first_name USING (row_id)
JOIN assign_territory USING (row_id)
JOIN impute_specialty USING (row_id)
JOIN normalize_drug d USING (row_id)
