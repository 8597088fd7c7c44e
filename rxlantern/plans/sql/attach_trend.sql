-- uses: classify_trend, prescriber_profiles
SELECT npi, recency_year, frequency, volume, yoy_slope_pct, trend
FROM prescriber_profiles JOIN classify_trend USING (npi)
