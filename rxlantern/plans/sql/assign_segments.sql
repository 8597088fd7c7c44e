-- uses: score_prescribers
WITH placed AS (
    SELECT npi, rfm_score,
           list_transform([[0.6, 0.9, 0.9], [-1.2, 0.5, 0.5], [0.5, -0.6, -0.6], [-1.3, -1.0, -1.0]],
                          lambda centre: list_distance(centre, [r_norm, f_norm, v_norm])) AS distances,
           list_min(distances) AS distance,
           (list_position(distances, distance) - 1)::INT AS cluster
    FROM score_prescribers
), means AS (
    SELECT cluster, sum(round(rfm_score * 100)) / count(*) AS mean FROM placed GROUP BY cluster
), places AS (
    SELECT cluster,
           rank() OVER (ORDER BY mean DESC) + (count(*) OVER (PARTITION BY mean) - 1) // 2 AS place
    FROM means
)
SELECT npi, cluster, distance, ['High Priority', 'Growth', 'Maintenance', 'Dormant'][place] AS segment
FROM placed JOIN places USING (cluster)
