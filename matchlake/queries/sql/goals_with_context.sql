-- uses: fact_goal, fact_match, dim_player, dim_club, dim_stadium
SELECT g.record_id, g.match_id, g.is_home, g.minute_text,
       p.player_id, p.standard AS player, c.club_id, c.standard AS club,
       s.stadium_id, s.standard AS stadium,
       if(g.is_home, m.home_coach, m.away_coach) AS coach, m.home_score, m.away_score
FROM fact_goal g
JOIN (SELECT * FROM fact_match
      QUALIFY row_number() OVER (PARTITION BY match_id
                                 ORDER BY ingested_at DESC, record_id DESC) = 1
     ) m ON m.match_id = g.match_id
LEFT JOIN (SELECT *, min(player) OVER (PARTITION BY player_id) AS standard FROM dim_player) p
       ON p.player = g.player AND p.club IS NOT DISTINCT FROM g.club
LEFT JOIN (SELECT *, min(club) OVER (PARTITION BY club_id) AS standard FROM dim_club) c
       ON c.club = g.club
LEFT JOIN (SELECT *, min(stadium) OVER (PARTITION BY stadium_id) AS standard FROM dim_stadium) s
       ON s.stadium = m.stadium
