-- uses: spellings, valid_claims
WITH stated AS (
    SELECT npi, total_drug_cost, coalesce(nppes_provider_state, '') AS state,
           coalesce(lower(s.stripped), '') AS specialty, coalesce(d.standard, '') AS drug
    FROM valid_claims
    LEFT JOIN spellings s ON s.sent = specialty_description
    LEFT JOIN spellings d ON d.sent = drug_name
), unmapped AS (
    SELECT 'state' AS field, state AS unmapped_value, * FROM stated
    WHERE state NOT IN (SELECT t.state FROM state_territories t)
    UNION ALL
    SELECT 'specialty', specialty, * FROM stated
    WHERE specialty NOT IN (SELECT unnest([y.spelling, lower(y.specialty)]) FROM specialty_synonyms y)
    UNION ALL
    SELECT 'drug', drug, * FROM stated WHERE drug NOT IN (SELECT drug_name FROM drug_catalog)
)
SELECT field, unmapped_value, count(*) AS row_count, count(DISTINCT npi) AS prescribers,
       sum(total_drug_cost::DECIMAL(18, 2))::DOUBLE AS total_drug_cost
FROM unmapped
GROUP BY field, unmapped_value
