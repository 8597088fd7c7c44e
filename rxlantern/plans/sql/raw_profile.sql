-- uses: land_raw_claims
SELECT *, 17 AS column_count FROM land_raw_claims
