SELECT row_id, coalesce(nppes_provider_first_name, 'UNKNOWN') AS first_name FROM raw_claims
