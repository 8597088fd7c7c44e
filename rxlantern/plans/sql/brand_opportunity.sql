-- uses: exact_claims, prescriber_profiles
WITH own AS (
    SELECT npi, drug_class, p.specialty, sum(claims)::BIGINT AS claims, sum(brand)::BIGINT AS brand_claims
    FROM exact_claims JOIN drug_catalog USING (drug_name) JOIN prescriber_profiles p USING (npi)
    GROUP BY npi, drug_class, p.specialty
), compared AS (
    SELECT *, sum(claims) OVER peers - claims AS peer_claims,
           sum(brand_claims) OVER peers - brand_claims AS peer_brand
    FROM own WINDOW peers AS (PARTITION BY specialty, drug_class)
)
SELECT npi, drug_class, specialty, claims, brand_claims, peer_brand / peer_claims AS peer_share,
       claims * peer_share - brand_claims AS gap_claims
FROM compared
WHERE peer_claims > 0 AND claims * peer_brand > brand_claims * peer_claims
