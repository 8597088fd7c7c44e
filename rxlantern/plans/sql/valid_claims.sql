-- uses: checked_claims
SELECT * EXCLUDE (failures) FROM checked_claims WHERE len(failures) = 0
