-- uses: annual_amounts, scores_as_of_year
SELECT as_of_year, segment, count(*) AS prescribers, count(*) FILTER (spend > 0) AS active_next_year,
       sum(spend)::DOUBLE AS next_volume, avg(spend) / nullif(any_value(usual), 0) AS lift
FROM (
    SELECT as_of_year, segment, coalesce(a.cost, 0) AS spend,
           avg(spend) OVER (PARTITION BY as_of_year) AS usual
    FROM scores_as_of_year s LEFT JOIN annual_amounts a ON a.npi = s.npi AND a.year = as_of_year + 1
    WHERE as_of_year <= 2021
)
GROUP BY as_of_year, segment
