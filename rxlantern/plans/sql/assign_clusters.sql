-- uses: label_segments
SELECT npi, rfm_score, cluster FROM label_segments
