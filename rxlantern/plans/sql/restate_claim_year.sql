-- uses: exact_claims, valid_corrected_claims
SELECT year, count(*) AS row_count, count(DISTINCT npi) AS prescribers,
       sum(total_claim_count)::BIGINT AS total_claims, sum(cost)::DOUBLE AS total_drug_cost
FROM (
    SELECT year, npi, total_claim_count, cost FROM exact_claims WHERE year <> 2021
    UNION ALL
    SELECT year, npi, total_claim_count, cost FROM valid_corrected_claims WHERE year = 2021
)
GROUP BY year
