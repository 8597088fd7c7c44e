-- uses: annual_amounts
SELECT npi, year, claims AS annual_claims FROM annual_amounts
