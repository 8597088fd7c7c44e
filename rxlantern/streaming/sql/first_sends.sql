-- uses: valid_claims
SELECT min(row_id) AS row_id, * EXCLUDE (row_id, reported_at) FROM valid_claims GROUP BY ALL
