WITH
placed AS (SELECT * FROM business_localities JOIN business_categories USING (business_id)),
cells AS (
    SELECT business_id, locality, category FROM placed
    UNION SELECT business_id, locality, NULL FROM placed
    UNION SELECT business_id, NULL, category FROM placed
)
SELECT locality, category, count(DISTINCT business_id) AS business_count,
       count(*) AS review_count, avg(stars) AS avg_stars
FROM cells JOIN counted USING (business_id) GROUP BY ALL
