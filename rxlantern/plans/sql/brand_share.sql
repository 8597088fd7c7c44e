-- uses: prescriber_profiles
SELECT npi, brand_sov FROM prescriber_profiles
