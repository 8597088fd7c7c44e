-- uses: score_prescribers
WITH weights AS (
    SELECT r::INT AS r_weight, f::INT AS f_weight, (100 - r - f)::INT AS v_weight
    FROM (SELECT r, unnest(generate_series(10, 90 - r, 5)) AS f FROM generate_series(10, 80, 5) AS t(r))
), checked AS (
    SELECT w.*, volume, r_weight * r_score + f_weight * f_score + v_weight * v_score >= 300 AS target,
           rfm_score >= 3 AS standard
    FROM weights w LEFT JOIN score_prescribers
      ON r_weight * r_score + f_weight * f_score + v_weight * v_score >= 300 OR rfm_score >= 3
)
SELECT r_weight, f_weight, v_weight, count(*) FILTER (target) AS targets,
       coalesce(sum(volume::DECIMAL(18, 2)) FILTER (target), 0)::DOUBLE AS target_volume,
       count(*) FILTER (target AND NOT standard) AS gained,
       count(*) FILTER (standard AND NOT target) AS lost
FROM checked
GROUP BY r_weight, f_weight, v_weight
