-- uses: scores_as_of_year
SELECT npi, min(as_of_year) AS valid_from, nullif(max(as_of_year), 2022) AS valid_to, segment,
       max(as_of_year) = 2022 AS is_current
FROM (
    SELECT *, as_of_year - row_number() OVER (PARTITION BY npi, segment ORDER BY as_of_year) AS run
    FROM scores_as_of_year
)
GROUP BY npi, segment, run
