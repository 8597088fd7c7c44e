-- uses: scores_as_of_year
SELECT as_of_year, from_segment, to_segment, count(*) AS prescribers,
       sum(volume::DECIMAL(18, 2))::DOUBLE AS volume,
       count(*) / sum(count(*)) OVER (PARTITION BY as_of_year, from_segment) AS share_of_from
FROM (
    SELECT b.as_of_year, coalesce(a.segment, 'New') AS from_segment, b.segment AS to_segment, b.volume
    FROM scores_as_of_year b
    LEFT JOIN scores_as_of_year a ON a.npi = b.npi AND a.as_of_year = b.as_of_year - 1
    WHERE b.as_of_year >= 2020
)
GROUP BY as_of_year, from_segment, to_segment
