-- uses: prescriber_deciles
SELECT npi, volume, volume_rank FROM prescriber_deciles
