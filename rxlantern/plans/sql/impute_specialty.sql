-- uses: spellings, normalize_specialty
SELECT row_id, r.drug_name,
       coalesce(n.specialty, c.default_specialty, 'General Practice') AS specialty,
       n.specialty IS NULL AS imputed
FROM raw_claims r
JOIN normalize_specialty n USING (row_id)
LEFT JOIN spellings s ON s.sent = r.drug_name
LEFT JOIN drug_catalog c ON c.drug_name = s.titled
