-- uses: score_prescribers
SELECT npi, r_score, f_score, v_score, rfm_score FROM score_prescribers
