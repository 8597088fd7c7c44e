-- uses: checked_claims
WITH rules(rule_no, rule_name) AS (
    VALUES (1, 'null_npi'), (2, 'non_us'), (3, 'suppressed'), (4, 'bad_claims'), (5, 'bad_cost')
)
SELECT rule_no, rule_name, count(row_id) AS dropped,
       ((SELECT count(*) FROM raw_claims) - sum(count(row_id)) OVER (ORDER BY rule_no))::BIGINT
           AS remaining
FROM rules LEFT JOIN checked_claims ON failures[1] = rule_name
GROUP BY rule_no, rule_name
