-- uses: score_prescribers
SELECT territory, specialty, count(*) AS hcp_count, sum(frequency)::BIGINT AS total_claims,
       (2 * sum((rfm_score * 1000)::BIGINT) + count(*)) // (2 * count(*)) / 1000 AS avg_rfm
FROM score_prescribers
WHERE specialty IN ('Cardiology', 'Internal Medicine', 'Endocrinology')
GROUP BY territory, specialty
