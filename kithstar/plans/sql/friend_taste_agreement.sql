WITH visits AS (SELECT user_id, business_id, avg(stars) AS rating FROM counted GROUP BY ALL)
SELECT user_a, user_b, count(*) AS shared_count, avg(abs(a.rating - b.rating)) AS mean_gap
FROM friendships
JOIN visits a ON a.user_id = user_a
JOIN visits b ON b.user_id = user_b AND b.business_id = a.business_id
GROUP BY ALL
