WITH
marked AS (
    SELECT *, coalesce(micros - lag(micros) OVER in_order > 1800000000, true) AS opens
    FROM new_reviews WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY micros)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY micros) AS sitting FROM marked
)
SELECT user_id, min(changed_at) AS first_at, max(changed_at) AS last_at,
       count(*) AS review_count, avg(stars) AS avg_stars
FROM numbered GROUP BY user_id, sitting
