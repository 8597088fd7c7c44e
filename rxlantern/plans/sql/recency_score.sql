-- uses: score_prescribers
SELECT npi, recency_year, r_score FROM score_prescribers
