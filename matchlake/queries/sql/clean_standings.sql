-- uses: clean_results as results, ranked_results
SELECT * FROM ranked_results
