SELECT user_id, string_agg(friend_id, ',' ORDER BY friend_id) AS friends, count(*) AS list_size
FROM changed_links GROUP BY user_id
