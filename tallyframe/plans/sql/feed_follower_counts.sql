SELECT * FROM (SELECT friend AS user_id, count(DISTINCT follow_id) AS followers FROM follows GROUP BY 1) c
