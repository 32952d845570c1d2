-- uses: protected_players, protected_matches
SELECT 'protected_players' AS table_name, count(*) AS row_count,
       count(DISTINCT player_token) AS token_count, count(DISTINCT club_token) AS club_token_count,
       min(player_token) AS smallest_token
FROM protected_players
UNION ALL
SELECT 'protected_matches', count(*), count(DISTINCT match_token),
       (SELECT count(DISTINCT token)
        FROM (SELECT unnest([home_token, away_token]) AS token FROM protected_matches)),
       min(match_token)
FROM protected_matches
