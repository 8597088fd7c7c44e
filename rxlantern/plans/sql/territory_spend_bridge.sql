-- uses: annual_amounts, prescriber_profiles
WITH steps AS (
    SELECT territory, p.year, coalesce(a.cost, 0) AS was, coalesce(b.cost, 0) AS now,
           EXISTS (SELECT 1 FROM annual_amounts e WHERE e.npi = p.npi AND e.year < p.year) AS known
    FROM (SELECT npi, territory, unnest([2020, 2021, 2022]) AS year FROM prescriber_profiles) p
    LEFT JOIN annual_amounts a ON a.npi = p.npi AND a.year = p.year - 1
    LEFT JOIN annual_amounts b ON b.npi = p.npi AND b.year = p.year
)
SELECT territory, year, sum(was)::DOUBLE AS opening,
       sum(if(NOT known, now, 0))::DOUBLE AS new_spend,
       sum(if(known AND was = 0, now, 0))::DOUBLE AS returned_spend,
       sum(if(was > 0 AND now > was, now - was, 0))::DOUBLE AS grown_spend,
       sum(if(now > 0 AND was > now, was - now, 0))::DOUBLE AS shrunk_spend,
       sum(if(now = 0, was, 0))::DOUBLE AS lost_spend, sum(now)::DOUBLE AS closing
FROM steps
GROUP BY territory, year
