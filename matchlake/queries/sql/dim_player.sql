-- uses: player_events
SELECT DISTINCT md5(upper(concat_ws('_', trim(player, ' '), trim(club, ' ')))) AS player_id,
       player, club
FROM player_events
