-- uses: fact_match, fact_goal, fact_card, fact_stat, dim_club, dim_stadium, dim_player
SELECT table_name, 'silver_' || table_name AS stage, row_count, key_count
FROM (SELECT 'fact_match', count(*), count(DISTINCT match_id) FROM fact_match
      UNION ALL SELECT 'fact_goal', count(*), count(DISTINCT match_id) FROM fact_goal
      UNION ALL SELECT 'fact_card', count(*), count(DISTINCT match_id) FROM fact_card
      UNION ALL SELECT 'fact_stat', count(*), count(DISTINCT match_id) FROM fact_stat
      UNION ALL SELECT 'dim_club', count(*), count(DISTINCT club_id) FROM dim_club
      UNION ALL SELECT 'dim_stadium', count(*), count(DISTINCT stadium_id) FROM dim_stadium
      UNION ALL SELECT 'dim_player', count(*), count(DISTINCT player_id) FROM dim_player
     ) counted (table_name, row_count, key_count)
