-- uses: prescriber_profiles
SELECT npi, frequency, brand_claims FROM prescriber_profiles
