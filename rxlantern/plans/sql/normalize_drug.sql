-- uses: spellings
SELECT row_id, r.drug_name AS sent_as, s.standard AS drug_name
FROM raw_claims r LEFT JOIN spellings s ON s.sent = r.drug_name
