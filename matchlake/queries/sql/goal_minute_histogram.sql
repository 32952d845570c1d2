-- uses: fact_goal
SELECT ['0-15', '16-30', '31-45', '46-60', '61-75', '76-90', '90+']
           [least(greatest((number + 14) // 15, 1), 7)] AS bucket,
       count(*) AS goals
FROM (SELECT TRY_CAST(regexp_replace(minute_text, '\D', '', 'g') AS INT) AS number FROM fact_goal)
WHERE number <= 120
GROUP BY bucket
