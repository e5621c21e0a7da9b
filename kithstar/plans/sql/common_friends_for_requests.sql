SELECT user_a, user_b, request_count,
       CASE WHEN user_a NOT IN (FROM users) OR user_b NOT IN (FROM users) THEN 'unknown_user'
            WHEN forth.user_id IS NOT NULL AND back.user_id IS NOT NULL THEN 'friends'
            WHEN forth.user_id IS NOT NULL OR back.user_id IS NOT NULL THEN 'one_way'
            ELSE 'none' END AS relation,
       coalesce(shared, 0) AS common_count
FROM requested
LEFT JOIN (
    SELECT user_a, user_b, count(*) AS shared
    FROM requested
    JOIN links a ON a.user_id = user_a
    JOIN links b ON b.user_id = user_b AND b.friend_id = a.friend_id
    GROUP BY ALL
) USING (user_a, user_b)
LEFT JOIN links forth ON forth.user_id = user_a AND forth.friend_id = user_b
LEFT JOIN links back ON back.user_id = user_b AND back.friend_id = user_a
