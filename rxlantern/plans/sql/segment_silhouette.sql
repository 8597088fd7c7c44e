-- uses: score_prescribers, assign_segments
WITH points AS (
    SELECT [r_norm, f_norm, v_norm] AS point, cluster, count(*) AS n
    FROM score_prescribers JOIN assign_segments USING (npi) GROUP BY ALL
), to_cluster AS (
    SELECT point, cluster, n, other.cluster = cluster AS own, sum(other.n) AS size,
           sum(other.n * list_distance(point, other.point)) AS total
    FROM (SELECT *, unnest((SELECT list(p) FROM points p)) AS other FROM points)
    GROUP BY point, cluster, n, other.cluster
), widths AS (
    SELECT cluster, n, max(total / nullif(size - 1, 0)) FILTER (own) AS a,
           min(total / size) FILTER (NOT own) AS b,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / greatest(a, b), 0) END AS width
    FROM to_cluster GROUP BY point, cluster, n
)
SELECT coalesce(w.cluster, -1) AS cluster, coalesce(sum(n), 0)::BIGINT AS prescribers,
       sum(n * width) / sum(n) AS silhouette, coalesce(silhouette > 0.35, false) AS actionable
FROM widths w
GROUP BY ROLLUP (w.cluster)
