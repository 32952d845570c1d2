-- uses: stat_values
SELECT season, stat, side,
       sign(millionths) * ((abs(millionths) + 5000 * n) // (10000 * n)) / 100 AS mean_value
FROM (SELECT season, stat, side, count(*) AS n,
             sum((digits::DECIMAL(30, 6) * 1000000)::HUGEINT) AS millionths
      FROM stat_values
      GROUP BY ALL)
