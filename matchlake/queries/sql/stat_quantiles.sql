-- uses: stat_values
SELECT season, stat, n AS value_count, sorted[1] AS min_value, sorted[n] AS max_value,
       sorted[(10 * n + 99) // 100] AS p10, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(90 * n + 99) // 100] AS p90, sorted[(99 * n + 99) // 100] AS p99
FROM (SELECT season, stat, count(*) AS n, list_sort(list(digits::DOUBLE)) AS sorted
      FROM stat_values
      GROUP BY ALL)
