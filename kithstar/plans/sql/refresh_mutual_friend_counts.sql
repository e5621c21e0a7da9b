WITH recounted AS (
    SELECT p.user_id AS user_a, p.friend_id AS user_b, count(b.friend_id) AS new_count
    FROM changed_friend_sides p
    JOIN changed_links a ON a.user_id = p.user_id
    LEFT JOIN changed_links b ON b.user_id = p.friend_id AND b.friend_id = a.friend_id
    WHERE p.user_id < p.friend_id GROUP BY ALL
)
SELECT user_a, user_b, mutual_count AS old_count, new_count
FROM mutuals FULL JOIN recounted USING (user_a, user_b)
WHERE mutual_count IS DISTINCT FROM new_count
