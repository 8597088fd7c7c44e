-- uses: prescriber_profiles
WITH scores AS (
    SELECT *,
           CASE WHEN recency_year BETWEEN 2019 AND 2022 THEN recency_year - 2018 ELSE 1 END AS r_score,
           greatest(1, ceil(4 * percent_rank() OVER (ORDER BY frequency, npi)))::INT AS f_score,
           greatest(1, ceil(4 * percent_rank() OVER (ORDER BY volume, npi)))::INT AS v_score
    FROM prescriber_profiles
)
SELECT *, (25 * r_score + 35 * f_score + 40 * v_score) / 100 AS rfm_score,
       coalesce((r_score - avg(r_score) OVER ()) / nullif(stddev_pop(r_score) OVER (), 0), 0) AS r_norm,
       coalesce((f_score - avg(f_score) OVER ()) / nullif(stddev_pop(f_score) OVER (), 0), 0) AS f_norm,
       coalesce((v_score - avg(v_score) OVER ()) / nullif(stddev_pop(v_score) OVER (), 0), 0) AS v_norm
FROM scores
