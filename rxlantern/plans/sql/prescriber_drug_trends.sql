-- uses: exact_claims
SELECT npi, drug_name, count(*) AS years_active, max(year) AS recency_year,
       sum(claims)::BIGINT AS total_claims,
       CASE WHEN count(*) > 1
            THEN round(regr_slope(claims, year - 2020) / (avg(claims) + 1e-9) * 100, 2) + 0.0
       END AS yoy_slope_pct,
       CASE WHEN yoy_slope_pct IS NULL THEN 'Single Year' WHEN yoy_slope_pct >= 10 THEN 'Growing'
            WHEN yoy_slope_pct <= -10 THEN 'Declining' ELSE 'Stable' END AS trend
FROM (
    SELECT npi, drug_name, year, sum(claims) AS claims
    FROM exact_claims WHERE drug_name <> '' GROUP BY npi, drug_name, year
)
GROUP BY npi, drug_name
