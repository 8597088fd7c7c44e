-- uses: prescriber_profiles
WITH ordered AS (
    SELECT territory, spend, row_number() OVER falling AS place, sum(spend) OVER falling AS held,
           count(*) OVER whole AS n, sum(spend) OVER whole AS total
    FROM (
        SELECT npi, unnest([territory, NULL]) AS territory, volume::DECIMAL(18, 2) AS spend
        FROM prescriber_profiles
    )
    WINDOW whole AS (PARTITION BY territory), falling AS (PARTITION BY territory ORDER BY spend DESC, npi)
)
SELECT territory, n AS prescribers, total::DOUBLE AS volume,
       max(held) FILTER (place = ceil(n / 100)) / total AS top_1_share,
       max(held) FILTER (place = ceil(n / 10)) / total AS top_10_share,
       min(place) FILTER (5 * held >= 4 * total) AS prescribers_for_80,
       sum(held - place * spend) / total / n AS gini
FROM ordered
GROUP BY territory, n, total
