-- uses: prescriber_profiles
SELECT npi, frequency, volume, frequency_rank, volume_rank,
       greatest(1, ceil(10 * (frequency_rank - 1) / steps))::INT AS frequency_decile,
       greatest(1, ceil(10 * (volume_rank - 1) / steps))::INT AS volume_decile
FROM (
    SELECT *, row_number() OVER (ORDER BY frequency, npi) AS frequency_rank,
           row_number() OVER (ORDER BY volume, npi) AS volume_rank,
           greatest(count(*) OVER () - 1, 1) AS steps
    FROM prescriber_profiles
)
