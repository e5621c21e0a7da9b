WITH totals AS (
    SELECT (SELECT count(*) FROM users) AS user_count,
           (SELECT count(*) FROM links WHERE user_id <> friend_id) AS link_count,
           (SELECT count(*) FROM friendships) AS friendship_count,
           (SELECT coalesce(max(friend_count), 0) FROM friend_counts) AS max_friends,
           (SELECT count(*) FROM common_friends WHERE friend_id > user_b) AS triangle_count,
           (SELECT sum(friend_count * (friend_count - 1) / 2) FROM friend_counts) AS wedges
)
SELECT user_count, link_count, friendship_count,
       2 * friendship_count / nullif(link_count, 0) AS reciprocity,
       max_friends, triangle_count, 3 * triangle_count / nullif(wedges, 0) AS transitivity
FROM totals
