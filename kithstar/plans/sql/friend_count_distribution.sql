SELECT friend_count, count(*) AS user_count,
       sum(count(*)) OVER (ORDER BY friend_count DESC) / sum(count(*)) OVER () AS share_at_least
FROM friend_counts GROUP BY friend_count
