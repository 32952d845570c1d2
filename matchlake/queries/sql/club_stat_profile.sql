-- uses: stat_values
WITH means AS (
    SELECT season, club,
           avg(digits::DOUBLE) FILTER (stat = 'Shots') AS shots,
           avg(digits::DOUBLE) FILTER (stat = 'Shots on target') AS shots_on_target,
           avg(digits::DOUBLE) FILTER (stat = 'Possession') AS possession,
           avg(digits::DOUBLE) FILTER (stat = 'Passes') AS passes,
           avg(digits::DOUBLE) FILTER (stat = 'Pass accuracy') AS pass_accuracy,
           avg(digits::DOUBLE) FILTER (stat = 'Fouls') AS fouls
    FROM stat_values
    WHERE trim(club, ' ') <> ''
    GROUP BY season, club
    HAVING coalesce(shots, shots_on_target, possession, passes, pass_accuracy, fouls) IS NOT NULL
)
SELECT m.*, p.shots AS previous_shots, p.possession AS previous_possession
FROM means m LEFT JOIN means p ON p.club = m.club AND p.season = m.season - 1
