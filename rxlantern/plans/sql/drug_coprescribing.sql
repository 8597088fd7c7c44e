-- uses: clean_claims
WITH written AS (
    SELECT npi, drug_name, count(*) OVER (PARTITION BY drug_name) AS users
    FROM clean_claims WHERE drug_name <> '' GROUP BY npi, drug_name
)
SELECT a.drug_name AS drug_a, b.drug_name AS drug_b, a.users AS prescribers_a, b.users AS prescribers_b,
       count(*) AS prescribers_both,
       count(*) * (SELECT count(DISTINCT npi) FROM written) / (a.users * b.users) AS lift
FROM written a JOIN written b ON a.npi = b.npi AND a.drug_name < b.drug_name
GROUP BY a.drug_name, b.drug_name, a.users, b.users
HAVING count(*) >= 5
