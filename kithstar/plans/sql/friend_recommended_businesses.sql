WITH candidates AS (
    SELECT s.user_id, business_id, count(DISTINCT friend_id) AS fan_count
    FROM friend_sides s JOIN counted ON counted.user_id = friend_id
    WHERE stars >= 4 GROUP BY ALL
)
SELECT user_id, row_number() OVER best_first::INT AS place, business_id, fan_count
FROM candidates ANTI JOIN reviews USING (user_id, business_id)
WINDOW best_first AS (PARTITION BY user_id ORDER BY fan_count DESC, business_id DESC)
QUALIFY place <= 10
