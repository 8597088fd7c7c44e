-- uses: brand_share
SELECT *, printf('%.1f%%', round_even(round(brand_sov * 10000) / 10, 0) / 10) AS label
FROM brand_share
