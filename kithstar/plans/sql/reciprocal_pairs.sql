WITH sizes AS (SELECT user_id, count(*) AS size FROM links GROUP BY ALL)
SELECT user_a, user_b, a.size AS list_size_a, b.size AS list_size_b
FROM friendships JOIN sizes a ON a.user_id = user_a JOIN sizes b ON b.user_id = user_b
