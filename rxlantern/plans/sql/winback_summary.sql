-- uses: winback_targets
SELECT count(*) AS candidates, coalesce(sum(recoverable_volume), 0) AS recoverable_volume,
       avg(recovery_rate) AS avg_recovery_rate
FROM winback_targets
