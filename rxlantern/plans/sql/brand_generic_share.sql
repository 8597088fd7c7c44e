-- uses: exact_claims
SELECT territory, drug_type, count(DISTINCT npi) AS hcp_count, sum(claims)::BIGINT AS total_claims,
       (20000 * sum(claims) // sum(sum(claims)) OVER (PARTITION BY territory) + 1) // 2 / 100 AS sov_pct
FROM exact_claims
GROUP BY territory, drug_type
