-- uses: clean_profile, score_checks, trend_checks
SELECT check_name, observed,
       coalesce(CASE WHEN check_name IN ('clean_rows', 'prescribers', 'specialties') THEN observed > 0
                     WHEN check_name = 'min_r_score' THEN observed = 1
                     WHEN check_name IN ('max_r_score', 'max_rfm_score') THEN observed = 4
                     ELSE observed = 0 END, false) AS passed
FROM (SELECT COLUMNS(*)::DOUBLE FROM clean_profile POSITIONAL JOIN score_checks POSITIONAL JOIN trend_checks)
UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
