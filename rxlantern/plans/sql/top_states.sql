-- uses: score_prescribers
SELECT state, count(*) AS hcp_count, sum(frequency)::BIGINT AS total_claims,
       round(sum(volume::DECIMAL(18, 2)))::DOUBLE AS total_drug_cost,
       (2 * sum((rfm_score * 1000)::BIGINT) + count(*)) // (2 * count(*)) / 1000 AS avg_rfm
FROM score_prescribers
GROUP BY state
ORDER BY total_drug_cost DESC, state NULLS FIRST
LIMIT 10
