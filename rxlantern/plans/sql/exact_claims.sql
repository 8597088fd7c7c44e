-- The clean claims with short names for their amounts, and cost as a decimal.
-- uses: clean_claims
SELECT *, total_claim_count AS claims, TRY_CAST(total_drug_cost AS DECIMAL(18, 2)) AS cost,
       CASE WHEN drug_type = 'brand' THEN total_claim_count ELSE 0 END AS brand
FROM clean_claims
