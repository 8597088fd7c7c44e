-- uses: score_prescribers
SELECT *, (25 * r_score + 35 * local_f_score + 40 * local_v_score) / 100 AS local_rfm_score
FROM (
    SELECT npi, territory, r_score, rfm_score,
           greatest(1, ceil(4 * percent_rank() OVER (t ORDER BY frequency, npi)))::INT AS local_f_score,
           greatest(1, ceil(4 * percent_rank() OVER (t ORDER BY volume, npi)))::INT AS local_v_score
    FROM score_prescribers WINDOW t AS (PARTITION BY territory)
)
