-- uses: classify_trend
SELECT count(yoy_slope_pct) FILTER (trend = 'Single Year') AS single_year_with_slope,
       count(*) FILTER (trend <> 'Single Year' AND yoy_slope_pct IS NULL) AS multi_year_without_slope
FROM classify_trend
