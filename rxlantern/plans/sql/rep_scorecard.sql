-- uses: year_end_scores
SELECT rep_id, v.year, count(*) AS visits, count(DISTINCT v.npi) AS prescribers,
       count(*) FILTER (segment = 'High Priority') AS priority_visits, count(h.npi) AS control_visits,
       count(*) FILTER (segment IS NULL) AS unscored_visits, priority_visits / count(*) AS priority_share
FROM (SELECT DISTINCT visit_id, npi, rep_id, year(visited_at)::INT AS year FROM visits) v
LEFT JOIN year_end_scores s ON s.npi = v.npi AND s.as_of_year + 1 = v.year
LEFT JOIN (SELECT DISTINCT npi, year FROM outreach_holdouts) h ON h.npi = v.npi AND h.year = v.year
GROUP BY rep_id, v.year
