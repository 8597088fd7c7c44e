-- uses: final_prescribers
SELECT npi, last_name, first_name, state, territory, specialty, recency_year, frequency, volume,
       brand_sov, r_score, f_score, v_score, rfm_score, segment, trend, yoy_slope_pct
FROM final_prescribers
