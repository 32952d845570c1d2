-- uses: standings, home_away_performance, scorer_ranking, season_goal_trend
-- uses: stat_averages, cards_by_club, coach_performance, goal_minute_histogram
SELECT table_name, 'gold_' || table_name AS stage, row_count,
       if(table_name = 'stat_averages', NULL, coalesce(total, 0))::BIGINT AS control_total
FROM (SELECT 'standings', count(*), sum(points) FROM standings
      UNION ALL SELECT 'home_away_performance', count(*), sum(points) FROM home_away_performance
      UNION ALL SELECT 'scorer_ranking', count(*), sum(goals) FROM scorer_ranking
      UNION ALL SELECT 'season_goal_trend', count(*), sum(total_goals) FROM season_goal_trend
      UNION ALL SELECT 'stat_averages', count(*), NULL FROM stat_averages
      UNION ALL SELECT 'cards_by_club', count(*), sum(yellow_cards + red_cards) FROM cards_by_club
      UNION ALL SELECT 'coach_performance', count(*), sum(points) FROM coach_performance
      UNION ALL SELECT 'goal_minute_histogram', count(*), sum(goals) FROM goal_minute_histogram
     ) counted (table_name, row_count, total)
