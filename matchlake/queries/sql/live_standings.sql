-- uses: finished_fixtures as results, ranked_results
SELECT * EXCLUDE (draws, losses) FROM ranked_results
