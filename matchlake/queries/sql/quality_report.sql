-- uses: deliveries, fact_goal
WITH listed AS (
    SELECT record_id, count(*) FILTER (is_home) AS home_goals,
           count(*) FILTER (NOT is_home) AS away_goals
    FROM fact_goal
    GROUP BY record_id
), defects AS (
    SELECT competition, season, count(*) AS matches,
           count(*) - count(DISTINCT (round_no, home, away, match_date)) AS duplicate_keys,
           count(*) - count(match_date) AS null_dates,
           count(*) FILTER (home_score IS NULL OR away_score IS NULL) AS null_scores,
           count(*) FILTER (abs(home_goals - home_score) + abs(away_goals - away_score) > 0)
               AS score_mismatches
    FROM deliveries LEFT JOIN listed USING (record_id)
    GROUP BY competition, season
), orphans AS (
    SELECT competition, season, count(DISTINCT event_id) FILTER (record_id IS NULL) AS orphan_events
    FROM match_events LEFT JOIN deliveries USING (competition, season, round_no, home, away)
    GROUP BY competition, season
)
SELECT competition, season, coalesce(COLUMNS(* EXCLUDE (competition, season)), 0)
FROM defects FULL JOIN orphans USING (competition, season)
