-- uses: score_prescribers
SELECT npi, last_name, specialty, state, territory, volume AS total_drug_cost,
       frequency AS total_claims, rfm_score
FROM score_prescribers
ORDER BY volume DESC, npi
LIMIT 10
