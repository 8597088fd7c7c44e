-- uses: top_prescribers, top_states, brand_generic_share, specialty_by_territory
-- uses: top_dormant_prescribers
SELECT 'top_prescribers' AS report, row_number() OVER (ORDER BY total_drug_cost DESC, npi)::INT AS row_no,
       npi::VARCHAR AS subject, specialty AS detail, total_claims AS claims, total_drug_cost AS measure
FROM top_prescribers
UNION ALL
SELECT 'top_states', row_number() OVER (ORDER BY total_drug_cost DESC, state NULLS FIRST)::INT,
       state, NULL, total_claims, total_drug_cost
FROM top_states
UNION ALL
SELECT 'brand_generic_share', row_number() OVER (ORDER BY territory, drug_type DESC NULLS LAST)::INT,
       territory, drug_type, total_claims, sov_pct
FROM brand_generic_share
UNION ALL
SELECT 'specialty_by_territory', row_number() OVER (ORDER BY territory, total_claims DESC, specialty)::INT,
       territory, specialty, total_claims, avg_rfm
FROM specialty_by_territory
UNION ALL
SELECT 'top_dormant_prescribers', row_number() OVER (ORDER BY volume DESC, npi)::INT,
       npi::VARCHAR, specialty, frequency, volume
FROM top_dormant_prescribers
