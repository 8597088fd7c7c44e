WITH latest AS (
    SELECT * FROM claim_corrections
    WHERE change_type = 'delete' OR (change_type = 'upsert' AND year IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT * EXCLUDE (reported_at), 'kept' AS origin
    FROM raw_claims WHERE row_id NOT IN (SELECT row_id FROM latest)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, change_type, changed_at),
           CASE WHEN row_id IN (SELECT row_id FROM raw_claims) THEN 'updated' ELSE 'inserted' END AS origin
    FROM latest WHERE change_type = 'upsert'
)
SELECT * REPLACE (CASE WHEN NOT isnan(total_drug_cost) THEN total_drug_cost END AS total_drug_cost)
FROM merged
