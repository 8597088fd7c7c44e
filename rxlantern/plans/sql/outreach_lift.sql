-- uses: annual_amounts, year_end_scores
WITH members AS (
    SELECT s.as_of_year + 1 AS year, segment, ifnull(new.claims, 0) - ifnull(old.claims, 0) AS change,
           h.npi IS NOT NULL AS control, v.npi IS NOT NULL AND NOT control AS seen
    FROM year_end_scores s
    LEFT JOIN (SELECT DISTINCT npi, year FROM outreach_holdouts) h
           ON h.npi = s.npi AND h.year = s.as_of_year + 1
    LEFT JOIN (SELECT DISTINCT npi, year(visited_at) AS year FROM visits) v
           ON v.npi = s.npi AND v.year = s.as_of_year + 1
    LEFT JOIN annual_amounts old ON old.npi = s.npi AND old.year = s.as_of_year
    LEFT JOIN annual_amounts new ON new.npi = s.npi AND new.year = s.as_of_year + 1
    WHERE s.as_of_year + 1 IN (SELECT year FROM outreach_holdouts)
)
SELECT year, segment, count(*) FILTER (seen) AS visited, count(*) FILTER (control) AS controls,
       avg(change) FILTER (seen) AS visited_change, avg(change) FILTER (control) AS control_change,
       visited_change - control_change AS lift,
       sqrt(var_samp(change) FILTER (seen) / visited + var_samp(change) FILTER (control) / controls)
           AS standard_error
FROM members
GROUP BY year, segment
