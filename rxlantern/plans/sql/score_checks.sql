-- uses: score_prescribers
SELECT min(r_score) AS min_r_score, max(r_score) AS max_r_score, max(rfm_score) AS max_rfm_score,
       count(*) - count(DISTINCT npi) AS duplicate_npis
FROM score_prescribers
