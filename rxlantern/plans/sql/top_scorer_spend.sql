-- uses: exact_claims, score_prescribers
SELECT territory, drug_type, count(DISTINCT npi) AS prescribers, sum(cost)::DOUBLE AS drug_cost
FROM exact_claims
WHERE npi IN (SELECT npi FROM score_prescribers WHERE rfm_score >= 3.5)
GROUP BY territory, drug_type
