-- uses: landed_matches
SELECT source_file, competition, season, round_no, clubs.home AS home, clubs.away AS away,
       goals.home AS home_goals, goals.away AS away_goals, date_text,
       coalesce(len(stats), 0)::INT AS stat_entries, stadium
FROM landed_matches
