-- uses: score_prescribers
SELECT npi, r_score, f_score, v_score, rfm_score, r_norm, f_norm, v_norm FROM score_prescribers
