-- uses: prescriber_profiles
SELECT npi, specialty, recency_year,
       least(0.35, CASE WHEN recency_year >= 2020 THEN 0.28 WHEN recency_year = 2019 THEN 0.20 ELSE 0.14 END
           * CASE WHEN specialty IN ('Cardiology', 'Endocrinology') THEN 1.15
                  WHEN specialty IN ('Internal Medicine', 'Family Practice') THEN 1.05 ELSE 0.90 END
       )::DOUBLE AS recovery_rate
FROM prescriber_profiles
