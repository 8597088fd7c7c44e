-- uses: classify_trend, prescriber_profiles
SELECT npi, years_active, yoy_slope_pct
FROM classify_trend JOIN prescriber_profiles USING (npi)
WHERE years_active > 1
