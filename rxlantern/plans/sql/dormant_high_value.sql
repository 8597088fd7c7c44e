-- uses: score_prescribers
SELECT npi, last_name, first_name, state, territory, specialty, recency_year, frequency, volume,
       r_score, f_score, v_score, rfm_score
FROM score_prescribers
WHERE v_score = 4 AND r_score = 1
