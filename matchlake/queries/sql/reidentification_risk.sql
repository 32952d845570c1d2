-- uses: deliveries
SELECT season, count(*) AS group_count, sum(size)::BIGINT AS matches,
       count(*) FILTER (size = 1) AS singled_out, sum(if(size < 5, size, 0))::BIGINT AS below_five,
       max(size) AS largest_group
FROM (SELECT season, count(DISTINCT match_id) AS size
      FROM deliveries
      GROUP BY season, round_no, match_date, home_score, away_score)
GROUP BY season
