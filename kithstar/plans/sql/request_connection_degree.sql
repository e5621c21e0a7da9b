WITH
one AS (
    SELECT user_a, user_b, friend_id AS tip FROM requested JOIN friend_sides ON user_id = user_a
),
two AS (SELECT user_a, user_b, friend_id AS tip FROM one JOIN friend_sides ON user_id = one.tip),
chains AS (
    SELECT user_a, user_b, 1 AS hops FROM one WHERE tip = user_b
    UNION ALL
    SELECT user_a, user_b, 2 FROM two WHERE tip = user_b
    UNION ALL
    SELECT user_a, user_b, 3 FROM two JOIN friend_sides ON user_id = tip AND friend_id = user_b
),
shortest AS (
    SELECT user_a, user_b, hops, count(*) AS paths FROM chains GROUP BY user_a, user_b, hops
    QUALIFY hops = min(hops) OVER (PARTITION BY user_a, user_b)
)
SELECT user_a, user_b, hops, coalesce(paths, 0) AS path_count
FROM requested LEFT JOIN shortest USING (user_a, user_b)
