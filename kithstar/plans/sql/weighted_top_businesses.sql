SELECT row_number() OVER (ORDER BY score DESC, business_id DESC)::INT AS place, *
FROM (
    SELECT business_id, count(*) AS review_count, avg(stars) AS avg_stars,
           (sum(stars) + 10 * (SELECT avg(stars) FROM counted)) / (count(*) + 10) AS score
    FROM counted GROUP BY business_id
)
QUALIFY place <= 10
