-- Every text that cleaning looks at, stripped, in title case, and both.
SELECT sent,
       regexp_replace(sent, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS stripped,
       coalesce(array_to_string(list_transform(
           regexp_extract_all(sent, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda word: upper(word[1]) || lower(word[2:])), ''), '') AS titled,
       regexp_replace(titled, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS standard
FROM (
    SELECT unnest([specialty_description, drug_name]) AS sent FROM raw_claims
    UNION
    SELECT unnest([specialty_description, drug_name]) FROM claim_corrections
)
WHERE sent IS NOT NULL
