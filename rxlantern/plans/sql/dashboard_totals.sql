-- uses: final_prescribers
SELECT territory, specialty, segment, trend, count(*) AS prescribers,
       sum(frequency)::BIGINT AS total_claims, sum(volume::DECIMAL(18, 2))::DOUBLE AS volume,
       sum(brand_claims) / sum(frequency) AS brand_share, avg(rfm_score) AS avg_rfm
FROM final_prescribers
GROUP BY CUBE (territory, specialty, segment, trend)
HAVING count(*) > 0
