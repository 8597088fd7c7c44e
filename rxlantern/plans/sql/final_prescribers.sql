-- uses: score_prescribers, trend_and_winback
SELECT *, list_position(['High Priority', 'Growth', 'Maintenance', 'Dormant'], segment) AS segment_no
FROM score_prescribers JOIN trend_and_winback USING (npi)
