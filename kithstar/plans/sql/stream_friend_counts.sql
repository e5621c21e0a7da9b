SELECT user_id, count(*) AS friend_count FROM changed_friend_sides GROUP BY user_id
