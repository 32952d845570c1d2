-- uses: fact_goal, fact_card
SELECT competition, season, count(DISTINCT round_no) AS rounds, max(round_no) AS last_round,
       count(*) AS matches, count(*) FILTER (len(stats) > 0) AS with_stats_listed,
       count(*) FILTER (len([s FOR s IN stats IF trim(concat(s.home, s.away), ' ') <> '']) > 0)
           AS with_stats_filled,
       count(*) FILTER (record_id IN (SELECT record_id FROM fact_goal)) AS with_goals,
       count(*) FILTER (record_id IN (SELECT record_id FROM fact_card)) AS with_cards
FROM raw_matches
GROUP BY competition, season
