-- uses: exact_claims
SELECT npi, year, sum(claims)::BIGINT AS claims, sum(brand)::BIGINT AS brand, sum(cost) AS cost
FROM exact_claims
GROUP BY npi, year
