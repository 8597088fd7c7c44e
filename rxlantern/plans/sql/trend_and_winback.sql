-- uses: assign_segments, classify_trend, winback_targets
SELECT npi, segment, yoy_slope_pct, trend, recovery_rate, recoverable_volume
FROM assign_segments JOIN classify_trend USING (npi) LEFT JOIN winback_targets USING (npi)
