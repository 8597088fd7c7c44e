-- uses: exact_claims
SELECT row_id, npi, drug_name, year, total_drug_cost / claims AS cost_per_claim,
       median(cost_per_claim) OVER (PARTITION BY drug_name, year) AS median_cost_per_claim,
       total_drug_cost - claims * median_cost_per_claim AS excess_cost
FROM exact_claims
WHERE drug_name <> ''
QUALIFY cost_per_claim > 5 * median_cost_per_claim
