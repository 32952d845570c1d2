-- uses: dim_player
SELECT sha256($salt || '|' || player_id) AS player_token, player[1] || '***' AS masked_name,
       sha256($salt || '|' || club) AS club_token
FROM dim_player
