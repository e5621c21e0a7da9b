SELECT user_id, count(*) AS review_count, count(DISTINCT business_id) AS business_count,
       count(DISTINCT business_id) FILTER (visits > 1) AS repeat_business_count,
       avg(stars) AS avg_stars, avg(business_mean) AS usual_stars
FROM (
    SELECT *, avg(stars) OVER (PARTITION BY business_id) AS business_mean,
           count(*) OVER (PARTITION BY business_id, user_id) AS visits
    FROM counted
)
WHERE user_id IS NOT NULL GROUP BY user_id
