-- uses: checked_claims
WITH keyed AS (
    SELECT *, list_transform(
        [nppes_provider_last_org_name, nppes_provider_first_name, nppes_provider_state],
        lambda part: upper(
            regexp_replace(coalesce(part, ''), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g'))
    ) AS who
    FROM checked_claims
), known AS (
    SELECT DISTINCT who, npi FROM keyed WHERE npi IS NOT NULL AND who[1] <> '' AND who[3] <> ''
)
SELECT row_id, count(known.npi) AS candidates,
       CASE WHEN count(known.npi) = 1 THEN min(known.npi) END AS proposed_npi, total_drug_cost
FROM keyed LEFT JOIN known USING (who)
WHERE failures = ['null_npi']
GROUP BY row_id, total_drug_cost
