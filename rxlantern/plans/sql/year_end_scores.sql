-- Scores and segments at the end of every year that a job may ask for.
-- uses: annual_amounts
WITH years(as_of_year) AS (
    FROM generate_series(2019, 2023) UNION SELECT year - 1 FROM annual_amounts
    UNION SELECT year - 1 FROM outreach_holdouts UNION SELECT year(visited_at) - 1 FROM visits
), profiles AS (
    SELECT as_of_year::INT AS as_of_year, npi, max(year) AS recency_year,
           sum(claims)::BIGINT AS frequency, sum(cost)::DOUBLE AS volume
    FROM annual_amounts JOIN years ON year <= as_of_year
    GROUP BY ALL
), scores AS (
    SELECT *, greatest(1, 4 - (as_of_year - recency_year)) AS r_score,
           greatest(1, ceil(4 * percent_rank() OVER (y ORDER BY frequency, npi)))::INT AS f_score,
           greatest(1, ceil(4 * percent_rank() OVER (y ORDER BY volume, npi)))::INT AS v_score
    FROM profiles WINDOW y AS (PARTITION BY as_of_year)
), points AS (
    SELECT *, (25 * r_score + 35 * f_score + 40 * v_score) / 100 AS rfm_score,
           [coalesce((r_score - avg(r_score) OVER y) / nullif(stddev_pop(r_score) OVER y, 0), 0),
            coalesce((f_score - avg(f_score) OVER y) / nullif(stddev_pop(f_score) OVER y, 0), 0),
            coalesce((v_score - avg(v_score) OVER y) / nullif(stddev_pop(v_score) OVER y, 0), 0)] AS point
    FROM scores WINDOW y AS (PARTITION BY as_of_year)
), placed AS (
    SELECT *,
           list_transform([[0.6, 0.9, 0.9], [-1.2, 0.5, 0.5], [0.5, -0.6, -0.6], [-1.3, -1.0, -1.0]],
                          lambda centre: list_distance(centre, point)) AS distances,
           list_position(distances, list_min(distances)) AS cluster
    FROM points
), means AS (
    SELECT as_of_year, cluster, sum(round(rfm_score * 100)) / count(*) AS mean FROM placed GROUP BY ALL
), places AS (
    SELECT as_of_year, cluster, rank() OVER (PARTITION BY as_of_year ORDER BY mean DESC)
           + (count(*) OVER (PARTITION BY as_of_year, mean) - 1) // 2 AS place
    FROM means
)
SELECT as_of_year, npi, recency_year, frequency, volume, r_score, f_score, v_score, rfm_score,
       ['High Priority', 'Growth', 'Maintenance', 'Dormant'][place] AS segment
FROM placed JOIN places USING (as_of_year, cluster)
