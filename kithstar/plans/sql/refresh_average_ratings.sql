WITH pooled AS (
    SELECT business_id, stars, false AS added FROM counted
    UNION ALL
    SELECT business_id, stars, true FROM text_reviews ANTI JOIN reviews USING (review_id)
    WHERE review_id <> ''
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY business_id, stars) = 1
)
SELECT business_id, count(*) AS review_count, count(*) FILTER (added) AS added_count,
       avg(stars) AS avg_stars
FROM pooled GROUP BY business_id
