SELECT *, least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b FROM links
