-- uses: exact_claims, year_end_scores
WITH members AS (
    SELECT npi, as_of_year + 1 AS year, segment FROM year_end_scores
    UNION ALL SELECT npi, min(year), 'New' FROM exact_claims GROUP BY npi
)
SELECT l.drug_name, l.year AS launch_year, segment, count(DISTINCT m.npi) AS prescribers,
       count(DISTINCT c.npi) AS adopters, coalesce(sum(c.claims), 0)::BIGINT AS claims,
       adopters / prescribers AS adoption_rate, min(d.launch_year) AS market_year
FROM (SELECT drug_name, min(year) AS year FROM exact_claims WHERE drug_name <> '' GROUP BY ALL) l
JOIN members m ON m.year = l.year
LEFT JOIN exact_claims c ON c.npi = m.npi AND c.drug_name = l.drug_name AND c.year = l.year
LEFT JOIN drug_launches d ON d.drug_name = l.drug_name
GROUP BY l.drug_name, l.year, segment
