-- uses: final_prescribers
SELECT npi, territory, state, segment, visits,
       (earlier * ceil(total / 1500)::BIGINT // total + 1)::BIGINT AS rep_no,
       ceil(total / 1500)::BIGINT AS reps
FROM (
    SELECT *, [12, 6, 2, 1][segment_no] AS visits, sum(visits) OVER (PARTITION BY territory) AS total,
           sum(visits) OVER (PARTITION BY territory ORDER BY state NULLS FIRST, npi) - visits AS earlier
    FROM final_prescribers
)
