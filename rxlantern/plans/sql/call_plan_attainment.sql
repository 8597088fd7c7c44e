-- uses: score_prescribers, year_end_scores
WITH made AS (
    SELECT npi, year(visited_at)::INT AS year, count(DISTINCT visit_id) AS n FROM visits GROUP BY ALL
), members AS (
    SELECT s.as_of_year + 1 AS year, p.territory, s.segment, ifnull(m.n, 0) AS n,
           CASE WHEN s.v_score = 4 AND s.r_score = 1 THEN 0
                WHEN (s.npi, s.as_of_year + 1) IN (SELECT (npi, year) FROM outreach_holdouts) THEN 0
                ELSE MAP {'High Priority': 12, 'Growth': 6, 'Maintenance': 2, 'Dormant': 1}[s.segment]
           END AS due
    FROM year_end_scores s JOIN score_prescribers p USING (npi)
    LEFT JOIN made m ON m.npi = s.npi AND m.year = s.as_of_year + 1
    WHERE s.as_of_year + 1 IN (SELECT year FROM made)
)
SELECT year, territory, segment, count(*) AS prescribers, count(*) FILTER (n > 0) AS reached,
       sum(due)::BIGINT AS planned_visits, sum(n)::BIGINT AS made_visits,
       sum(least(due, n))::BIGINT AS on_plan_visits,
       on_plan_visits / nullif(planned_visits, 0) AS attainment
FROM members
GROUP BY year, territory, segment
UNION ALL
SELECT year, NULL, NULL, 0, 0, 0, sum(n)::BIGINT, 0, NULL
FROM (SELECT year, n FROM made UNION ALL SELECT year, -n FROM members)
GROUP BY year
