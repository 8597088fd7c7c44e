-- uses: checked_claims
SELECT date_trunc('week', reported_at)::DATE AS week_start, count(*) AS row_count,
       count(*) FILTER (failures[1] = 'null_npi') AS null_npi,
       count(*) FILTER (failures[1] = 'non_us') AS non_us,
       count(*) FILTER (failures[1] = 'suppressed') AS suppressed,
       count(*) FILTER (failures[1] = 'bad_claims') AS bad_claims,
       count(*) FILTER (failures[1] = 'bad_cost') AS bad_cost,
       count(*) FILTER (len(failures) = 0) AS clean_rows,
       count(*) FILTER (year(reported_at) - year > 1) AS late_reports
FROM checked_claims
GROUP BY week_start
