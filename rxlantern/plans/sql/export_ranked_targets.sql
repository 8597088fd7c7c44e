-- uses: final_prescribers
SELECT territory, segment,
       row_number() OVER (PARTITION BY territory, segment ORDER BY rfm_score DESC, npi)::INT
           AS rank_in_segment,
       npi, last_name, first_name, specialty, state, trend, yoy_slope_pct, recency_year, frequency,
       round_even(volume, 0) AS volume,
       printf('%.1f%%', round_even(round(brand_sov * 10000) / 10, 0) / 10) AS brand_sov, rfm_score
FROM final_prescribers
QUALIFY rank_in_segment <= 5
