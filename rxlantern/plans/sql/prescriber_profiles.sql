-- uses: exact_claims
SELECT npi,
       first(last_name ORDER BY row_id) FILTER (last_name IS NOT NULL) AS last_name,
       first(first_name ORDER BY row_id) AS first_name,
       first(state ORDER BY row_id) FILTER (state IS NOT NULL) AS state,
       first(territory ORDER BY row_id) AS territory,
       first(specialty ORDER BY row_id) AS specialty,
       max(year) AS recency_year,
       sum(claims)::BIGINT AS frequency,
       sum(cost)::DOUBLE AS volume,
       count(DISTINCT drug_name) AS unique_drugs,
       coalesce(sum(bene_count), 0)::BIGINT AS patient_count,
       count(DISTINCT year) AS years_active,
       sum(brand)::BIGINT AS brand_claims,
       -- Half up in whole numbers, less one where an exact half lies above an even number.
       ((20000 * sum(brand) + sum(claims)) // (2 * sum(claims))
        - (20000 * sum(brand) % (4 * sum(claims)) = sum(claims))::INT) / 10000 AS brand_sov
FROM exact_claims
GROUP BY npi
