SELECT user_id, friend_count, count(friend_id) AS triangle_count,
       CASE WHEN friend_count < 2 THEN 0
            ELSE triangle_count / (friend_count * (friend_count - 1) / 2) END AS clustering_share
FROM friend_counts LEFT JOIN common_friends ON friend_id = user_id
GROUP BY user_id, friend_count
