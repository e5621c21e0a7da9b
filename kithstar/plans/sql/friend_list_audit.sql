WITH
owned AS (SELECT user_id, count(*) AS row_count FROM adjacency WHERE user_id <> '' GROUP BY ALL),
kinds AS (
    SELECT e.*, CASE WHEN e.friend_id = e.user_id THEN 'self'
                     WHEN e.friend_id NOT IN (FROM users) THEN 'unknown'
                     WHEN back.user_id IS NULL THEN 'one_way'
                     ELSE 'friend' END AS kind
    FROM entries e LEFT JOIN links back ON back.user_id = e.friend_id AND back.friend_id = e.user_id
)
SELECT user_id, row_count, count(DISTINCT friend_id) AS listed_count,
       count(friend_id) - listed_count AS repeated_count,
       count(*) FILTER (kind = 'self') > 0 AS lists_self,
       count(DISTINCT friend_id) FILTER (kind = 'unknown') AS unknown_count,
       count(DISTINCT friend_id) FILTER (kind = 'one_way') AS one_way_count,
       count(DISTINCT friend_id) FILTER (kind = 'friend') AS friend_count
FROM owned LEFT JOIN kinds USING (user_id) GROUP BY user_id, row_count
