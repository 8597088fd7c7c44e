-- uses: final_prescribers
WITH means AS (
    SELECT segment, segment_no, count(*) AS prescribers,
           round_even(sum((rfm_score * 100)::BIGINT) / count(*), 0) / 100 AS avg_rfm,
           round_even(sum((volume * 100)::BIGINT) / count(*), 0) / 100 AS avg_vol
    FROM final_prescribers GROUP BY segment, segment_no
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY avg_rfm DESC, segment_no)::INT AS row_no FROM means
)
SELECT * EXCLUDE (segment_no), count(*) FILTER (row_no = segment_no) OVER () = 4 AS order_ok
FROM numbered
