-- uses: annual_amounts
SELECT npi,
       CASE WHEN count(*) > 1
            THEN round(regr_slope(claims, year - 2020) / (avg(claims) + 1e-9) * 100, 2) + 0.0
       END AS yoy_slope_pct,
       CASE WHEN yoy_slope_pct IS NULL THEN 'Single Year' WHEN yoy_slope_pct >= 10 THEN 'Growing'
            WHEN yoy_slope_pct <= -10 THEN 'Declining' ELSE 'Stable' END AS trend
FROM annual_amounts
GROUP BY npi
