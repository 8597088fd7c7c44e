SELECT * FROM raw_claims
WHERE total_claim_count > 0 AND total_drug_cost > 0 AND NOT isnan(total_drug_cost)
