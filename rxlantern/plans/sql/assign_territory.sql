SELECT row_id, nppes_provider_state, coalesce(t.territory, 'Other') AS territory
FROM raw_claims LEFT JOIN state_territories t ON t.state = nppes_provider_state
