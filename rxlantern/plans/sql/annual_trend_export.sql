-- uses: annual_claims, final_prescribers
SELECT a.*, segment, trend, specialty, territory
FROM annual_claims a JOIN final_prescribers USING (npi)
