-- uses: score_prescribers, recovery_rate
SELECT npi, last_name, first_name, state, territory, specialty, recency_year, frequency, volume,
       recovery_rate, (round(exact) - (exact % 2 = 0.5)::INT)::DOUBLE AS recoverable_volume
FROM (
    SELECT s.*, r.recovery_rate, volume::DECIMAL(24, 2) * r.recovery_rate::DECIMAL(5, 4) AS exact
    FROM score_prescribers s JOIN recovery_rate r USING (npi)
    WHERE v_score = 4 AND r_score = 1
)
