SELECT user_id || chr(9) || string_agg(friend_id, ',' ORDER BY friend_id) AS raw_line
FROM links
WHERE NOT regexp_matches(user_id, '[\t\n\r,]') AND NOT regexp_matches(friend_id, '[\t\n\r,]')
GROUP BY user_id
