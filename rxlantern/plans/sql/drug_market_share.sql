-- uses: exact_claims
WITH shares AS (
    SELECT territory, year, drug_name, drug_class, count(DISTINCT npi) AS prescribers,
           sum(claims)::BIGINT AS total_claims,
           100 * sum(claims) / sum(sum(claims)) OVER market AS share_pct,
           rank() OVER (market ORDER BY sum(claims) DESC)::INT AS market_rank
    FROM exact_claims JOIN drug_catalog USING (drug_name)
    GROUP BY territory, year, drug_name, drug_class
    WINDOW market AS (PARTITION BY territory, year, drug_class)
)
SELECT *, (
    SELECT max(CASE WHEN p.drug_name = s.drug_name THEN p.share_pct ELSE 0 END) FROM shares p
    WHERE p.territory = s.territory AND p.drug_class = s.drug_class AND p.year = s.year - 1
) AS previous_share_pct
FROM shares s
