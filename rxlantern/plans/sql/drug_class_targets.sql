-- uses: exact_claims, prescriber_profiles
WITH in_class AS (
    SELECT drug_class, npi, max(year) AS recency_year, sum(claims)::BIGINT AS frequency,
           sum(cost)::DOUBLE AS volume
    FROM exact_claims JOIN drug_catalog USING (drug_name) GROUP BY drug_class, npi
), scored AS (
    SELECT *, (25 * CASE WHEN recency_year BETWEEN 2019 AND 2022 THEN recency_year - 2018 ELSE 1 END
               + 35 * greatest(1, ceil(4 * percent_rank() OVER (c ORDER BY frequency, npi)))
               + 40 * greatest(1, ceil(4 * percent_rank() OVER (c ORDER BY volume, npi)))) / 100 AS rfm_score
    FROM in_class WINDOW c AS (PARTITION BY drug_class)
)
SELECT drug_class, territory,
       row_number() OVER (PARTITION BY drug_class, territory ORDER BY rfm_score DESC, npi)::INT
           AS target_rank,
       npi, s.recency_year, s.frequency, s.volume, rfm_score
FROM scored s JOIN prescriber_profiles USING (npi)
QUALIFY target_rank <= 5
