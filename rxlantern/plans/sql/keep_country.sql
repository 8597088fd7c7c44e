SELECT * FROM raw_claims WHERE nppes_provider_country = 'US'
