-- uses: annual_amounts
SELECT b.npi, b.year AS return_year, max(a.year) AS last_year, b.year - max(a.year) - 1 AS years_away,
       sum(a.cost)::DOUBLE AS prior_volume, b.cost::DOUBLE AS return_volume
FROM annual_amounts b JOIN annual_amounts a ON a.npi = b.npi AND a.year < b.year
GROUP BY b.npi, b.year, b.cost
HAVING years_away >= 1
