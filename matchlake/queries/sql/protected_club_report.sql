-- uses: delivery_sides, dim_player
SELECT sha256($salt || '|' || club) AS club_token, count(*) AS played,
       count(*) FILTER (won) AS wins, coalesce(sum(goals_for), 0)::BIGINT AS goals_for,
       (SELECT count(DISTINCT player_id) FROM dim_player p WHERE p.club = s.club) AS players
FROM delivery_sides s
WHERE club IS NOT NULL
GROUP BY club
