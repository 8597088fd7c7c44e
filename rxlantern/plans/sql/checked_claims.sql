-- The raw claims with the list of the rules that each fails.
SELECT *, list_filter([
    CASE WHEN npi IS NULL THEN 'null_npi' END,
    CASE WHEN nppes_provider_country IS DISTINCT FROM 'US' THEN 'non_us' END,
    CASE WHEN ge65_suppress_flag = '#' THEN 'suppressed' END,
    CASE WHEN coalesce(total_claim_count, 0) <= 0 THEN 'bad_claims' END,
    CASE WHEN coalesce(total_drug_cost, 0) <= 0 OR isnan(total_drug_cost) THEN 'bad_cost' END
], lambda failure: failure IS NOT NULL) AS failures
FROM raw_claims
