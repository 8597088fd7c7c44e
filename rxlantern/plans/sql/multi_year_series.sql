-- uses: annual_amounts
SELECT npi, year, claims AS annual_claims, count(*) OVER (PARTITION BY npi) AS years_active,
       lag(year) OVER career AS previous_year,
       100 * (claims - lag(claims) OVER career) / lag(claims) OVER career AS change_pct
FROM annual_amounts
WINDOW career AS (PARTITION BY npi ORDER BY year)
QUALIFY years_active > 1
