-- uses: exact_claims
WITH per_value AS (
    SELECT npi, attribute, value, min(row_id) AS first_row, sum(claims) AS claims
    FROM (
        SELECT npi, row_id, claims, unnest([last_name, state, territory, specialty]) AS value,
               unnest(['last_name', 'state', 'territory', 'specialty']) AS attribute
        FROM exact_claims
    )
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT npi, attribute, count(*) AS distinct_values, first(value ORDER BY first_row) AS profile_value,
       first(value ORDER BY claims DESC, first_row) AS main_value,
       list_sum(list(claims ORDER BY first_row)[2:])::BIGINT AS claims_elsewhere
FROM per_value
GROUP BY npi, attribute
HAVING count(*) > 1
