-- uses: segment_summary
SELECT count(*) AS segments, coalesce(bool_and(order_ok), false) AS order_ok FROM segment_summary
