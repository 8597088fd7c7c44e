-- uses: annual_amounts, year_end_scores
WITH made AS (
    SELECT npi, year(visited_at) AS year, count(DISTINCT visit_id) AS n FROM visits GROUP BY ALL
), members AS (
    SELECT s.as_of_year + 1 AS year, segment, ifnull(m.n, 0) AS n,
           ifnull(new.claims, 0) - ifnull(old.claims, 0) AS change
    FROM year_end_scores s
    LEFT JOIN made m ON m.npi = s.npi AND m.year = s.as_of_year + 1
    LEFT JOIN annual_amounts old ON old.npi = s.npi AND old.year = s.as_of_year
    LEFT JOIN annual_amounts new ON new.npi = s.npi AND new.year = s.as_of_year + 1
    WHERE s.as_of_year + 1 IN (SELECT year FROM made)
)
SELECT year, segment, CASE WHEN n < 3 THEN n WHEN n < 6 THEN 3 WHEN n < 12 THEN 6 ELSE 12 END::INT AS min_visits,
       count(*) AS prescribers, sum(n)::BIGINT AS visits, avg(change) AS mean_change,
       sqrt(var_samp(change) / count(*)) AS standard_error
FROM members
GROUP BY year, segment, min_visits
