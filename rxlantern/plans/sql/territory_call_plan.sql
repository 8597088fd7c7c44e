-- uses: final_prescribers
SELECT npi, territory, segment, trend, 'reengage' AS track, 'win back' AS rep_action,
       row_number() OVER (PARTITION BY territory ORDER BY recoverable_volume DESC, npi) AS call_order
FROM final_prescribers WHERE recoverable_volume IS NOT NULL
UNION ALL
SELECT npi, territory, segment, trend, 'visit',
       CASE WHEN segment_no = 1 AND trend = 'Growing' THEN 'accelerate'
            WHEN segment_no = 1 AND trend = 'Declining' THEN 'protect' ELSE 'standard' END,
       row_number() OVER (PARTITION BY territory ORDER BY segment_no, rfm_score DESC, npi)
FROM final_prescribers WHERE recoverable_volume IS NULL
