-- uses: year_end_scores
SELECT * FROM year_end_scores WHERE as_of_year BETWEEN 2019 AND 2022
