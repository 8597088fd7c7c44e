-- uses: checked_claims
SELECT row_id, npi, year, failures[1] AS reason, array_to_string(failures, ',') AS all_reasons
FROM checked_claims
WHERE len(failures) > 0
