-- uses: score_prescribers, assign_segments
SELECT npi, rfm_score, cluster, segment FROM score_prescribers JOIN assign_segments USING (npi)
