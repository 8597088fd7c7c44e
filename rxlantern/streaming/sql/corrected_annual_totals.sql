-- uses: valid_corrected_claims
SELECT npi, year, count(*) AS row_count, sum(total_claim_count)::BIGINT AS annual_claims,
       sum(cost)::DOUBLE AS annual_cost
FROM valid_corrected_claims
GROUP BY npi, year
