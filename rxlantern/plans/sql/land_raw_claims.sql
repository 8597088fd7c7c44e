SELECT count(*) AS row_count, count(*) - count(npi) AS null_npis,
       count(*) - count(specialty_description) AS null_specialties,
       count(*) FILTER (total_drug_cost < 0) AS negative_costs,
       count(*) FILTER (total_claim_count = 0) AS zero_claims
FROM raw_claims
