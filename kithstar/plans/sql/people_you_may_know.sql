WITH candidates AS (
    SELECT a.user_id, b.friend_id, count(*) AS common_count
    FROM friend_sides a JOIN friend_sides b ON a.friend_id = b.user_id
    WHERE a.user_id <> b.friend_id GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY common_count DESC, friend_id)::INT AS place,
       friend_id AS suggested_id, common_count
FROM candidates ANTI JOIN friend_sides USING (user_id, friend_id)
QUALIFY place <= 10
