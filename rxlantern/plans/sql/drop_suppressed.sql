SELECT * FROM raw_claims WHERE coalesce(ge65_suppress_flag, '') <> '#'
