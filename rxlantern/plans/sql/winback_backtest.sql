-- uses: exact_claims, annual_amounts, scores_as_of_year
WITH lapsed AS (
    SELECT as_of_year, s.npi, as_of_year - recency_year AS gap, v_score, volume,
           first(specialty ORDER BY row_id) AS specialty
    FROM scores_as_of_year s JOIN exact_claims c ON c.npi = s.npi AND c.year <= as_of_year
    WHERE as_of_year <= 2021 AND recency_year < as_of_year
    GROUP BY ALL
), rated AS (
    SELECT *, CASE WHEN gap <= 2 THEN 0.28 WHEN gap = 3 THEN 0.20 ELSE 0.14 END
            * CASE WHEN specialty IN ('Cardiology', 'Endocrinology') THEN 1.15
                   WHEN specialty IN ('Internal Medicine', 'Family Practice') THEN 1.05
                   ELSE 0.90 END AS rate
    FROM lapsed
)
SELECT as_of_year, gap, v_score, count(*) AS prescribers, count(a.npi) AS returned,
       count(a.npi) / count(*) AS observed_rate, avg(rate) AS assumed_rate,
       sum(volume * rate) AS expected_volume, coalesce(sum(a.cost), 0)::DOUBLE AS returned_volume
FROM rated r LEFT JOIN annual_amounts a ON a.npi = r.npi AND a.year = as_of_year + 1
GROUP BY as_of_year, gap, v_score
