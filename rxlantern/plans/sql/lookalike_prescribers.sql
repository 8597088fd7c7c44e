-- uses: exact_claims, assign_segments, export_ranked_targets
WITH mix AS (
    SELECT npi, drug_name, sum(claims) / sqrt(sum(sum(claims) ** 2) OVER (PARTITION BY npi)) AS weight
    FROM exact_claims WHERE drug_name <> '' GROUP BY npi, drug_name
), cosines AS (
    SELECT t.npi AS target_npi, c.npi, c.segment, round(sum(a.weight * b.weight), 6) AS similarity
    FROM export_ranked_targets t
    JOIN mix a ON a.npi = t.npi
    JOIN mix b ON b.drug_name = a.drug_name
    JOIN assign_segments c ON c.npi = b.npi
    WHERE t.segment = 'High Priority' AND c.segment <> 'High Priority'
    GROUP BY ALL
)
SELECT target_npi,
       row_number() OVER (PARTITION BY target_npi ORDER BY similarity DESC, npi)::INT AS match_rank,
       npi, segment, similarity
FROM cosines
QUALIFY match_rank <= 10
