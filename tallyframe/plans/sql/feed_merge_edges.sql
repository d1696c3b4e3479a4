SELECT DISTINCT ON (follow_id) follow_id, friend, follower, followed_at, received_at
FROM follows ORDER BY follow_id
