-- uses: deliveries
SELECT season, count(*) AS matches, sum(total)::BIGINT AS total_goals,
       sign(total_goals) * ((200 * abs(total_goals) + count(total)) // (2 * count(total))) / 100
           AS mean_goals,
       count(*) - count(*) FILTER (home_score = away_score) AS matches_with_winner
FROM (SELECT *, home_score::BIGINT + away_score AS total FROM deliveries)
GROUP BY season
