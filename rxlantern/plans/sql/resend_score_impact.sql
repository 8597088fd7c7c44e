-- uses: first_sends, score_prescribers
WITH totals AS (
    SELECT npi, sum(total_claim_count)::BIGINT AS frequency,
           sum(total_drug_cost::DECIMAL(18, 2))::DOUBLE AS volume
    FROM first_sends GROUP BY npi
)
SELECT npi, territory, o.frequency AS old_frequency, n.frequency AS new_frequency,
       o.volume AS old_volume, n.volume AS new_volume, rfm_score AS old_rfm_score,
       (25 * r_score + 35 * greatest(1, ceil(4 * percent_rank() OVER (ORDER BY n.frequency, npi)))
        + 40 * greatest(1, ceil(4 * percent_rank() OVER (ORDER BY n.volume, npi)))) / 100 AS new_rfm_score
FROM score_prescribers o JOIN totals n USING (npi)
QUALIFY old_rfm_score <> new_rfm_score
