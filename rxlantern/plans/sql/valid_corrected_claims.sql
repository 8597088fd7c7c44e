-- uses: merge_claim_corrections
SELECT *, total_drug_cost::DECIMAL(18, 2) AS cost
FROM merge_claim_corrections
WHERE npi IS NOT NULL AND nppes_provider_country = 'US' AND coalesce(ge65_suppress_flag, '') <> '#'
  AND total_claim_count > 0 AND total_drug_cost > 0
