WITH shared AS (
    SELECT user_a, user_b, count(*) AS friends, sum(1 / ln(friend_count)) AS weight
    FROM common_friends JOIN friend_counts ON user_id = friend_id GROUP BY ALL
)
SELECT user_a, user_b, coalesce(friends, 0) AS common_count,
       common_count / (a.friend_count + b.friend_count - common_count) AS jaccard,
       coalesce(weight, 0) AS adamic_adar
FROM friendships
LEFT JOIN shared USING (user_a, user_b)
JOIN friend_counts a ON a.user_id = user_a
JOIN friend_counts b ON b.user_id = user_b
