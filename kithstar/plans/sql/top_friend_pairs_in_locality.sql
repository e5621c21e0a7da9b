WITH
patrons AS (SELECT user_id FROM reviews SEMI JOIN local_ids USING (business_id)),
shared AS (SELECT * FROM common_friends WHERE friend_id IN (FROM patrons))
SELECT user_a, user_b, count(friend_id) AS common_count
FROM friendships LEFT JOIN shared USING (user_a, user_b)
WHERE user_a IN (FROM patrons) AND user_b IN (FROM patrons)
GROUP BY ALL ORDER BY common_count DESC, user_a, user_b LIMIT 10
