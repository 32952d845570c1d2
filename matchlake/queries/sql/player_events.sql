-- uses: fact_goal, fact_card
SELECT * FROM fact_goal UNION ALL BY NAME SELECT * FROM fact_card
