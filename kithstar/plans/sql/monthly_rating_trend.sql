WITH months AS (
    SELECT business_id, date_trunc('month', make_timestamp(micros))::DATE AS month_start,
           count(*) AS review_count, sum(stars) AS star_sum, avg(stars) AS avg_stars
    FROM new_reviews GROUP BY ALL
)
SELECT m.business_id, m.month_start, m.review_count, m.avg_stars,
       sum(past.star_sum) / sum(past.review_count) AS running_avg_stars,
       max(past.avg_stars) FILTER (past.month_start + INTERVAL 1 MONTH = m.month_start)
           AS previous_avg_stars
FROM months m
JOIN months past ON past.business_id = m.business_id AND past.month_start <= m.month_start
GROUP BY ALL
