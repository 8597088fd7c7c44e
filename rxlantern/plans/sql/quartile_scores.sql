-- uses: score_prescribers
SELECT npi, frequency, volume, f_score, v_score FROM score_prescribers
