-- Every field of Bronze that holds a name.
SELECT 'club' AS kind, unnest([clubs.home, clubs.away]) AS raw_name FROM raw_matches
UNION ALL SELECT 'coach', unnest([coach.home, coach.away]) FROM raw_matches
UNION ALL SELECT 'stadium', stadium FROM raw_matches
UNION ALL SELECT 'player', unnest(list_concat(goals_player.home, goals_player.away)).player
          FROM raw_matches
UNION ALL SELECT 'player', unnest(list_concat(
              cards.home.yellow, cards.home.red, cards.away.yellow, cards.away.red)).player
          FROM raw_matches
