WITH
fans AS (
    SELECT DISTINCT business_id, user_id FROM reviews
    WHERE stars = 5 AND user_id IS NOT NULL AND business_id IS NOT NULL
),
favourites AS (SELECT user_id, list(business_id) AS places FROM fans GROUP BY ALL),
corners AS (
    SELECT friend_id,
           unnest(list_intersect(list_intersect(a.places, b.places), c.places)) AS business_id
    FROM common_friends
    JOIN favourites a ON a.user_id = user_a
    JOIN favourites b ON b.user_id = user_b
    JOIN favourites c ON c.user_id = friend_id
)
SELECT business_id, count(*) // 3 AS ring_count, count(DISTINCT friend_id) AS member_count,
       fan_count, member_count / fan_count AS member_share
FROM corners
JOIN (SELECT business_id, count(*) AS fan_count FROM fans GROUP BY ALL) USING (business_id)
GROUP BY business_id, fan_count
