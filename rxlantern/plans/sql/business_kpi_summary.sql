-- uses: valid_claims, final_prescribers
WITH totals AS (
    SELECT (SELECT count(*) FROM raw_claims) AS raw_rows,
           (SELECT count(*) FROM valid_claims) AS clean_rows,
           count(*) AS prescribers, count(DISTINCT territory) AS territories,
           count(*) FILTER (segment_no = 1) AS high_priority,
           count(*) FILTER (segment_no = 2) AS growth,
           count(*) FILTER (segment_no = 3) AS maintenance,
           count(*) FILTER (segment_no = 4) AS dormant,
           sum(volume::DECIMAL(18, 2)) AS all_volume,
           coalesce(sum(volume::DECIMAL(18, 2)) FILTER (segment_no = 1), 0)::DOUBLE AS hp_volume,
           count(*) FILTER (segment_no = 1 AND trend = 'Growing') AS hp_growing,
           count(*) FILTER (segment_no = 1 AND trend = 'Declining') AS hp_declining,
           count(recoverable_volume) AS winback_candidates,
           coalesce(sum(recoverable_volume), 0) AS winback_volume
    FROM final_prescribers
)
SELECT raw_rows, clean_rows, 100 * (raw_rows - clean_rows) / nullif(raw_rows, 0) AS removed_pct,
       prescribers, territories, high_priority, growth, maintenance, dormant, hp_volume,
       100 * hp_volume / all_volume AS hp_spend_pct,
       100 * high_priority / nullif(prescribers, 0) AS hp_base_pct,
       hp_growing, hp_declining, winback_candidates, winback_volume
FROM totals
