-- uses: annual_amounts
SELECT cohort_year, y.year, count(*) AS cohort_size, count(a.npi) AS active,
       count(a.npi) / count(*) AS retention, coalesce(sum(a.cost), 0)::DOUBLE AS volume
FROM (SELECT npi, min(year) AS cohort_year FROM annual_amounts GROUP BY npi) m
JOIN (SELECT DISTINCT year FROM annual_amounts) y ON y.year >= cohort_year
LEFT JOIN annual_amounts a ON a.npi = m.npi AND a.year = y.year
GROUP BY cohort_year, y.year
