SELECT friend AS user_id,
  DATE '1970-01-01' + CAST(floor(epoch_us(followed_at) / 86400000000) AS INTEGER) AS day,
  count(DISTINCT follow_id) AS new_followers
FROM follows WHERE followed_at IS NOT NULL GROUP BY 1, 2
