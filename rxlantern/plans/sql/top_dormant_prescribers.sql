-- uses: score_prescribers
SELECT npi, last_name, specialty, state, territory, recency_year, frequency,
       round(s.volume) AS volume, rfm_score AS rfm
FROM score_prescribers s
WHERE v_score = 4 AND r_score = 1
ORDER BY round(s.volume) DESC, npi
LIMIT 10
