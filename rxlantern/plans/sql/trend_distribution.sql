-- uses: classify_trend
SELECT trend, count(*) AS prescribers, row_number() OVER (ORDER BY count(*) DESC, trend)::INT AS row_no
FROM classify_trend
GROUP BY trend
