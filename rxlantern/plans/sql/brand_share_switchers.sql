-- uses: annual_amounts
SELECT b.npi, b.year, a.claims AS previous_claims, b.claims, a.brand / a.claims AS previous_share,
       b.brand / b.claims AS brand_share,
       CASE WHEN brand_share > previous_share THEN 'to brand' ELSE 'from brand' END AS direction
FROM annual_amounts a JOIN annual_amounts b ON a.npi = b.npi AND a.year = b.year - 1
WHERE 4 * abs(b.brand::HUGEINT * a.claims - a.brand::HUGEINT * b.claims) >= a.claims::HUGEINT * b.claims
