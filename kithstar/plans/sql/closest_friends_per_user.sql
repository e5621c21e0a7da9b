SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id)::INT AS place,
       friend_id, mutual_count
FROM friend_sides
JOIN mutuals ON user_a = least(user_id, friend_id) AND user_b = greatest(user_id, friend_id)
QUALIFY place <= 10
