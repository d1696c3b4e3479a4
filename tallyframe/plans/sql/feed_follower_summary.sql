SELECT CAST(coalesce(sum(followers), 0) AS BIGINT) AS total_relationships,
       count(*) AS total_users,
       max(followers) AS max_followers, arg_min(user_id, (-followers, user_id)) AS max_user,
       min(followers) AS min_followers, arg_min(user_id, (followers, user_id)) AS min_user
FROM (SELECT friend AS user_id, count(DISTINCT follow_id) AS followers FROM follows GROUP BY 1) d
