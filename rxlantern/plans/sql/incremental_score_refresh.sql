-- uses: score_prescribers
SELECT * EXCLUDE (r_norm, f_norm, v_norm) FROM score_prescribers
