-- League tables from a table called results, which has one row per match with two scores.
WITH sides AS (
    SELECT competition, season, unnest([home, away]) AS club,
           unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS conceded
    FROM results
), records AS (
    SELECT competition, season, club, count(*) AS played,
           count(*) FILTER (scored > conceded) AS wins,
           count(*) FILTER (scored = conceded) AS draws,
           count(*) FILTER (scored < conceded) AS losses,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against
    FROM sides
    GROUP BY ALL
)
SELECT competition, season, club,
       dense_rank() OVER (PARTITION BY competition, season ORDER BY 3 * wins + draws DESC,
                          wins DESC, goals_for - goals_against DESC, goals_for DESC)::INT AS rank,
       3 * wins + draws AS points, played, wins, draws, losses, goals_for, goals_against
FROM records
