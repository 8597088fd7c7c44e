-- uses: score_prescribers, valid_corrected_claims
WITH profiles AS (
    SELECT npi, first(coalesce(t.territory, 'Other') ORDER BY row_id) AS territory,
           max(year) AS latest, sum(total_claim_count)::BIGINT AS frequency, sum(cost)::DOUBLE AS volume
    FROM valid_corrected_claims LEFT JOIN state_territories t ON t.state = nppes_provider_state
    GROUP BY npi
), rescored AS (
    SELECT *, (25 * CASE WHEN latest BETWEEN 2019 AND 2022 THEN latest - 2018 ELSE 1 END
               + 35 * greatest(1, ceil(4 * percent_rank() OVER (ORDER BY frequency, npi)))
               + 40 * greatest(1, ceil(4 * percent_rank() OVER (ORDER BY volume, npi)))) / 100 AS rfm_score
    FROM profiles
)
SELECT npi,
       CASE WHEN o.volume IS NULL THEN 'added' WHEN n.volume IS NULL THEN 'removed' ELSE 'changed' END
           AS outcome,
       o.territory AS old_territory, n.territory AS new_territory,
       o.frequency AS old_frequency, n.frequency AS new_frequency,
       o.volume AS old_volume, n.volume AS new_volume,
       o.rfm_score AS old_rfm_score, n.rfm_score AS new_rfm_score
FROM score_prescribers o FULL JOIN rescored n USING (npi)
WHERE (o.territory, o.frequency, o.volume, o.rfm_score)
      IS DISTINCT FROM (n.territory, n.frequency, n.volume, n.rfm_score)
