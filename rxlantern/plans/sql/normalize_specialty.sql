-- uses: spellings
SELECT row_id, specialty_description, coalesce(y.specialty, nullif(s.standard, '')) AS specialty
FROM raw_claims
LEFT JOIN spellings s ON s.sent = specialty_description
LEFT JOIN specialty_synonyms y ON y.spelling = lower(s.stripped)
