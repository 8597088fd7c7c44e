WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS sent,
           list_transform(sent, lambda field:
               nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           ) AS fields,
           list_transform(fields, lambda field:
               TRY_CAST(regexp_extract(field, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT)) AS numbers
    FROM claim_file_lines
), checked AS (
    SELECT line_id, file_name,
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN line_text[:4] = 'npi,' THEN 'header'
                WHEN len(sent) <> 15 OR array_to_string(sent, ',') <> line_text THEN 'bad_shape'
                WHEN TRY_CAST(numbers[9] AS INT) IS NULL
                  OR list_bool_or([fields[i] NOTNULL AND numbers[i] ISNULL FOR i IN [1, 10, 11, 13, 14]])
                  OR NOT regexp_full_match(fields[12], 'NaN|-?[0-9]+(\.[0-9]+)?') THEN 'bad_value'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS f,
           CASE WHEN status = 'ok' THEN numbers END AS n
    FROM split
)
SELECT line_id, file_name, status, n[1] AS npi, f[2] AS nppes_provider_last_org_name,
       f[3] AS nppes_provider_first_name, f[4] AS nppes_provider_state,
       f[5] AS nppes_provider_country, f[6] AS specialty_description, f[7] AS drug_name,
       f[8] AS drug_type, n[9]::INT AS year, n[10] AS total_claim_count,
       n[11] AS total_30_day_fill_count, nullif(f[12], 'NaN')::DOUBLE AS total_drug_cost,
       n[13] AS total_day_supply, n[14] AS bene_count, f[15] AS ge65_suppress_flag
FROM checked
