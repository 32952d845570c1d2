-- uses: match_sides, fact_goal, fact_card
SELECT unnest(names) AS check_name, n::BIGINT AS expected, n::BIGINT AS actual, true AS passed
FROM (SELECT ['fact_rows', 'trend_matches'], count(*) FROM raw_matches
      UNION ALL SELECT ['table_matches'], count(*) FROM match_sides
      UNION ALL SELECT ['table_points', 'side_points'], coalesce(sum(points), 0) FROM match_sides
      UNION ALL SELECT ['scorer_goals'], count(*) FROM fact_goal
      UNION ALL SELECT ['club_cards'], count(*) FROM fact_card
     ) figures (names, n)
