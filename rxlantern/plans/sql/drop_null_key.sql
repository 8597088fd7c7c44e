SELECT * FROM raw_claims WHERE npi IS NOT NULL
