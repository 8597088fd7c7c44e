-- uses: valid_claims
SELECT first_row_id, npi, year, copies, total_claim_count * (copies - 1) AS excess_claims,
       (total_drug_cost::DECIMAL(18, 2) * (copies - 1))::DOUBLE AS excess_cost
FROM (
    SELECT * EXCLUDE (row_id, reported_at), min(row_id) AS first_row_id, count(*) AS copies
    FROM valid_claims GROUP BY ALL
)
WHERE copies > 1
