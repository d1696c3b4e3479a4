SELECT follow_id, friend AS user_id, rank() OVER (PARTITION BY friend ORDER BY followed_at) - 1 AS followers_before
FROM (SELECT DISTINCT follow_id, friend, followed_at FROM follows WHERE followed_at IS NOT NULL)
